SELECT *, TIMESTAMP '2025-01-01' AS _data_processamento FROM features
