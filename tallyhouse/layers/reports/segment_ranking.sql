-- Current customers densely ranked by volume within their segment.
-- Ranks are taken within bands of volume a thousandth wide, so a large segment is spread over many
-- tasks, and are then raised by the number of distinct volumes in the bands above.
WITH banded AS (
    SELECT segmento_cliente, id_cliente, nome_cliente, volume_total, floor(log1p(volume_total) * 1000) AS band
    FROM (SELECT id_cliente, sum(valor_transacao) AS volume_total FROM IDENTIFIER(:fact) GROUP BY ALL)
    JOIN (SELECT * FROM IDENTIFIER(:customers) WHERE _registro_atual) USING (id_cliente)
),
bands AS (SELECT segmento_cliente AS segment, band, count(DISTINCT volume_total) AS n FROM banded GROUP BY ALL),
offsets AS (SELECT segment, band, sum(n) OVER (PARTITION BY segment ORDER BY band DESC) - n AS ahead FROM bands)
SELECT segmento_cliente, id_cliente, nome_cliente, volume_total,
       ahead + dense_rank() OVER (PARTITION BY segmento_cliente, banded.band ORDER BY volume_total DESC)
           AS posicao_ranking
FROM banded JOIN offsets ON segmento_cliente <=> segment AND banded.band = offsets.band
