-- The export read back is the player table itself.
SELECT nombre, posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, equipo
FROM players
