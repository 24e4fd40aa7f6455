-- All three report sections. Means are rounded in integers, because avg() gives a double.
WITH signings AS (
  SELECT * FROM players LEFT JOIN shirt_numbers ON jugador = nombre
  WHERE fichado >= DATE '2022-07-22' AND altura IS NOT NULL AND valor_mercado IS NOT NULL
), entries AS (
  SELECT 1 AS section, pie AS label, CAST(date_trunc('month', fichado) AS DATE) AS mes, *
  FROM signings
  UNION ALL SELECT 2, equipo, NULL, * FROM signings
  UNION ALL SELECT 3, CAST(dorsal AS VARCHAR), NULL, * FROM signings WHERE dorsal < 13
), lines AS (
  SELECT section, label, coalesce(mes, min(fichado)) AS fecha, count(*) AS qty,
    CAST((CAST(20 * sum(edad) AS BIGINT) + count(*)) // (2 * count(*)) * 0.1 AS DECIMAL(5, 1))
      AS prom_edad,
    CAST((CAST(200 * sum(altura) AS BIGINT) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(5, 2))
      AS prom_alt,
    CAST(round(max(valor_mercado)) AS DECIMAL(15, 0)) AS max_valor
  FROM entries WHERE label IS NOT NULL GROUP BY section, label, mes
)
SELECT *, row_number() OVER (
  PARTITION BY section, if(section = 1, label, NULL)
  ORDER BY if(section = 1, fecha, NULL), max_valor DESC, if(section = 3, length(label), 0), label
) AS line_num
FROM lines
