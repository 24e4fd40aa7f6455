-- Every column rule that an insert breaks. The lists are the valid positions and feet.
WITH checks AS (
  SELECT seq, unnest([
    ('not_null', 'nombre', NULL, nombre IS NULL),
    ('not_null', 'posicion', NULL, posicion IS NULL),
    ('not_null', 'edad', NULL, edad IS NULL),
    ('domain', 'posicion', posicion, posicion NOT IN (
      'Portero', 'Defensa', 'Defensa central', 'Lateral izquierdo', 'Lateral derecho', 'Pivote',
      'Mediocentro', 'Centrocampista', 'Interior derecho', 'Interior izquierdo',
      'Mediocentro ofensivo', 'Mediapunta', 'Extremo derecho', 'Extremo izquierdo', 'Delantero',
      'Delantero centro')),
    ('domain', 'pie', pie, pie NOT IN ('derecho', 'izquierdo', 'ambidiestro')),
    ('range', 'edad', CAST(edad AS VARCHAR), edad NOT BETWEEN 1 AND 99),
    ('range', 'altura', CAST(altura AS VARCHAR), altura <= 0 OR altura >= 3),
    ('range', 'valor_mercado', CAST(valor_mercado AS VARCHAR), valor_mercado < 0)
  ]) AS result
  FROM player_inserts
)
SELECT seq, result[1] AS rule, result[2] AS column_name, result[3] AS bad_value
FROM checks WHERE result[4]
