-- Recent signings per foot and month, numbered within each foot.
WITH lines AS (
  SELECT pie, CAST(date_trunc('month', fichado) AS DATE) AS mes_fichaje, count(*) AS qty,
    CAST((CAST(20 * sum(edad) AS BIGINT) + count(*)) // (2 * count(*)) * 0.1 AS DECIMAL(5, 1))
      AS prom_edad,
    CAST((CAST(200 * sum(altura) AS BIGINT) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5, 2))
      AS prom_alt,
    CAST(round(max(valor_mercado)) AS DECIMAL(15, 0)) AS max_valor
  FROM players
  WHERE fichado >= DATE '2022-07-22' AND altura IS NOT NULL AND valor_mercado IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY pie ORDER BY mes_fichaje) AS line_num
FROM lines WHERE pie IS NOT NULL
