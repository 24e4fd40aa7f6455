WITH stored AS (
    SELECT players.*, dorsal
    FROM players LEFT JOIN shirt_numbers ON jugador = nombre
),
teams AS (
    SELECT equipo, list_sort(list(DISTINCT dorsal)) AS worn
    FROM stored
    WHERE dorsal IS NOT NULL
    GROUP BY equipo
)
SELECT
    jugador AS nombre,
    stored.nombre IS NOT NULL AS found,
    posicion, edad, altura, pie, fichado, equipo_anterior, valor_mercado, stored.equipo, dorsal,
    CASE WHEN stored.nombre IS NOT NULL THEN coalesce(worn, []) END AS team_numbers
FROM (SELECT DISTINCT jugador FROM number_requests WHERE jugador IS NOT NULL)
LEFT JOIN stored ON stored.nombre = jugador
LEFT JOIN teams ON teams.equipo = stored.equipo
