-- The signings behind the analysis, with month and shirt number.
SELECT nombre, posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo,
  CAST(date_trunc('month', fichado) AS DATE) AS mes_fichaje, dorsal
FROM players LEFT JOIN shirt_numbers ON jugador = nombre
WHERE fichado >= DATE '2022-07-22' AND altura IS NOT NULL AND valor_mercado IS NOT NULL
