-- Numbers that several teammates hold.
SELECT equipo, dorsal, count(*) AS holders,
  arg_min(nombre, seq) AS first_holder, arg_max(nombre, seq) AS last_holder
FROM players JOIN shirt_numbers ON jugador = nombre
WHERE equipo IS NOT NULL GROUP BY ALL HAVING count(*) > 1
