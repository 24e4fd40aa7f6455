-- Each team's three most valuable recent signings.
SELECT equipo,
  CAST(row_number() OVER (PARTITION BY equipo ORDER BY valor_mercado DESC, nombre) AS INT) AS place,
  nombre, valor_mercado, dorsal
FROM players LEFT JOIN shirt_numbers ON jugador = nombre
WHERE fichado >= DATE '2022-07-22' AND altura IS NOT NULL AND valor_mercado IS NOT NULL
QUALIFY place <= 3 AND equipo IS NOT NULL
