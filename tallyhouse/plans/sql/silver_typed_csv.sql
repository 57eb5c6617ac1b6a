WITH split AS (
    SELECT seq, regexp_extract_all(linha || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS raw
    FROM linhas_csv WHERE trim(linha, ' ') <> '' AND NOT starts_with(linha, 'id_transacao;')
),
unquoted AS (
    SELECT seq, CASE WHEN len(raw) = 8 THEN list_transform(raw, lambda field:
               nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) END AS f
    FROM split
)
SELECT seq, f[1] AS id_transacao, f[2] AS id_cliente, f[3] AS id_conta,
       CASE WHEN regexp_full_match(f[4], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(f[4], '%d/%m/%Y %H:%M:%S') END AS data_transacao,
       CASE WHEN regexp_full_match(f[5], '-?(\d{1,12}|\d{1,3}(\.\d{3}){1,3}),\d\d')
            THEN replace(replace(f[5], '.', ''), ',', '.')::DOUBLE END AS valor_transacao,
       f[6] AS tipo_transacao, f[7] AS canal_transacao,
       CASE WHEN f IS NULL THEN ['linha_malformada'] ELSE nullif(list_filter(
           [CASE WHEN id_transacao IS NULL THEN 'id_nulo' END, CASE WHEN data_transacao IS NULL THEN 'data_nula' END,
            CASE WHEN valor_transacao <= 0 THEN 'valor_invalido' END,
            CASE WHEN valor_transacao IS NULL THEN 'valor_ilegivel' END],
           lambda reason: reason IS NOT NULL), []) END AS _motivo_rejeicao
FROM unquoted
