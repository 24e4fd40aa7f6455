-- Recent signings per low shirt number, ranked by top value.
WITH lines AS (
  SELECT dorsal, min(fichado) AS fecha_min, count(*) AS qty,
    CAST((CAST(20 * sum(edad) AS BIGINT) + count(*)) // (2 * count(*)) * 0.1 AS DECIMAL(5, 1))
      AS prom_edad,
    CAST((CAST(200 * sum(altura) AS BIGINT) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5, 2))
      AS prom_alt,
    CAST(round(max(valor_mercado)) AS DECIMAL(15, 0)) AS max_valor
  FROM players JOIN shirt_numbers ON jugador = nombre
  WHERE fichado >= DATE '2022-07-22' AND altura IS NOT NULL AND valor_mercado IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY max_valor DESC, dorsal) AS line_num
FROM lines WHERE dorsal < 13
