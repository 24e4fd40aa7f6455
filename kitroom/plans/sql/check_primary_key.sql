-- Inserts whose name is stored or came earlier, compared with that original.
WITH claims AS (
  SELECT seq, nombre,
    (posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo) AS details
  FROM (FROM player_inserts UNION ALL BY NAME SELECT * EXCLUDE (seq) FROM players)
  WHERE nombre IS NOT NULL
)
SELECT seq, nombre,
  if(first_value(seq) OVER arrivals IS NULL, 'stored', 'feed') AS clash,
  first_value(seq) OVER arrivals AS first_seq,
  details IS NOT DISTINCT FROM first_value(details) OVER arrivals AS identical
FROM claims
WINDOW arrivals AS (PARTITION BY nombre ORDER BY seq NULLS FIRST)
QUALIFY row_number() OVER arrivals > 1
