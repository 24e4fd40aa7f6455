-- Numbers that an arrival shares with a teammate after all transfers.
WITH last_moves AS (
  SELECT nombre, equipo AS new_team, true AS moved FROM transfers WHERE fichado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY fichado DESC, seq DESC) = 1
), wearers AS (
  SELECT dorsal, equipo AS old_team, if(moved, new_team, equipo) AS final_team
  FROM players JOIN shirt_numbers ON jugador = nombre LEFT JOIN last_moves USING (nombre)
), clashes AS (
  SELECT final_team AS equipo, dorsal, count(*) AS holders,
    count(*) FILTER (old_team IS DISTINCT FROM final_team) AS arrivals
  FROM wearers WHERE final_team IS NOT NULL GROUP BY ALL
)
SELECT *,
  (SELECT count(*) FROM wearers WHERE old_team = clashes.equipo AND dorsal = clashes.dorsal)
    AS holders_before
FROM clashes WHERE holders > 1 AND arrivals > 0
