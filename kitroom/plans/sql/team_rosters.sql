-- Every team's squad in shirt-number order.
SELECT equipo,
  row_number() OVER (PARTITION BY equipo ORDER BY dorsal NULLS LAST, nombre) AS line_num,
  dorsal, nombre, posicion, count(*) OVER (PARTITION BY equipo) AS squad
FROM players LEFT JOIN shirt_numbers ON jugador = nombre
WHERE equipo IS NOT NULL
