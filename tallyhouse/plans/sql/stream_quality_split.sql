SELECT data_lote, coalesce(array_to_string(faults, ','), '') AS reasons,
       if(is_valid, 'valid', 'quarantine') AS destination, count(*) AS n_rows
FROM judged GROUP BY ALL
