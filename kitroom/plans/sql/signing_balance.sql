-- Each team's recent arrivals against its departures.
WITH moves AS (
  SELECT equipo, equipo_anterior, coalesce(valor_mercado, 0) AS worth FROM players
  WHERE fichado >= DATE '2022-07-22' AND equipo IS DISTINCT FROM equipo_anterior
), ends AS (
  SELECT equipo, true AS arrives, worth FROM moves
  UNION ALL SELECT equipo_anterior, false, worth FROM moves
)
SELECT equipo,
  count(*) FILTER (arrives) AS arrivals,
  count(*) FILTER (NOT arrives) AS departures,
  CAST(sum(if(arrives, worth, 0)) AS DECIMAL(30, 2)) AS value_in,
  CAST(sum(if(arrives, 0, worth)) AS DECIMAL(30, 2)) AS value_out,
  CAST(sum(if(arrives, worth, -worth)) AS DECIMAL(30, 2)) AS balance
FROM ends WHERE equipo IS NOT NULL GROUP BY equipo
