-- Why each section counts or leaves out each player.
SELECT section,
  CASE
    WHEN fichado IS NULL THEN 'no_date'
    WHEN fichado < DATE '2022-07-22' THEN 'before_cutoff'
    WHEN valor_mercado IS NULL THEN 'no_value'
    WHEN altura IS NULL THEN 'no_height'
    WHEN section = 1 AND pie IS NULL THEN 'no_foot'
    WHEN section = 2 AND equipo IS NULL THEN 'no_team'
    WHEN section = 3 AND dorsal IS NULL THEN 'no_number'
    WHEN section = 3 AND dorsal >= 13 THEN 'high_number'
    ELSE 'counted'
  END AS reason,
  count(*) AS qty
FROM (
  SELECT unnest([1, 2, 3]) AS section, * FROM players LEFT JOIN shirt_numbers ON jugador = nombre
)
GROUP BY ALL
