-- Each team's first insert after which it has more than 88 names.
WITH arrivals AS (
  SELECT *, row_number() OVER (PARTITION BY equipo, nombre ORDER BY seq NULLS FIRST) = 1 AS is_new
  FROM (
    SELECT equipo, seq, nombre FROM player_inserts
    UNION ALL SELECT equipo, NULL, nombre FROM players
  )
  WHERE equipo IS NOT NULL AND nombre IS NOT NULL
), sizes AS (
  SELECT equipo, seq, nombre,
    count(*) FILTER (is_new) OVER (PARTITION BY equipo ORDER BY seq NULLS FIRST) AS squad
  FROM arrivals
)
SELECT * FROM sizes WHERE seq IS NOT NULL AND squad > 88
QUALIFY row_number() OVER (PARTITION BY equipo ORDER BY seq) = 1
