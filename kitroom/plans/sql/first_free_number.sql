-- The number that each team's next signing would get, per preference list.
WITH teams AS (
  SELECT equipo, list(coalesce(dorsal, 0)) AS held
  FROM players LEFT JOIN shirt_numbers ON jugador = nombre
  WHERE equipo IS NOT NULL GROUP BY equipo
), choices AS (
  SELECT *, unnest([[1, 12], [2, 6], [3], [4], [5], [7, 11], [8], [9], [10]]) AS wanted FROM teams
)
SELECT equipo, wanted[1] AS pool,
  CAST([n FOR n IN list_concat(wanted, range(13, 100)) IF NOT list_contains(held, n)][1] AS INT)
    AS dorsal,
  CASE WHEN dorsal < 13 THEN 'preferred' WHEN dorsal >= 13 THEN 'fallback' ELSE 'none' END AS kind
FROM choices
