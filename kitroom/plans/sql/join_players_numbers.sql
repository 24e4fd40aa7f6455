SELECT players.* EXCLUDE (seq), dorsal
FROM players JOIN shirt_numbers ON jugador = nombre
