-- Each player's spells with a team.
WITH days AS (
  SELECT nombre, equipo, fichado AS valid_from
  FROM transfers SEMI JOIN players USING (nombre) WHERE fichado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nombre, fichado ORDER BY seq DESC) = 1
  UNION ALL SELECT nombre, equipo, NULL FROM players
), changes AS (
  SELECT * FROM days
  QUALIFY valid_from IS NULL OR equipo IS DISTINCT FROM
    lag(equipo) OVER (PARTITION BY nombre ORDER BY valid_from NULLS FIRST)
)
SELECT nombre, row_number() OVER career AS spell, equipo, valid_from,
  lead(valid_from) OVER career AS valid_to
FROM changes
WINDOW career AS (PARTITION BY nombre ORDER BY valid_from NULLS FIRST)
