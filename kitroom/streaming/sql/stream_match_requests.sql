-- Requests for unknown players, with the inserts of that name within 24 hours.
SELECT request.seq, jugador, dorsal, count(sent.seq) AS matches, min(sent.seq) AS insert_seq,
  first(sent.equipo ORDER BY sent.seq) AS equipo
FROM number_requests AS request
LEFT JOIN player_inserts AS sent
  ON sent.nombre = jugador
  AND sent.sent_at BETWEEN request.sent_at - INTERVAL 24 HOUR AND request.sent_at + INTERVAL 24 HOUR
WHERE jugador IS NOT NULL AND jugador NOT IN (SELECT nombre FROM players)
GROUP BY request.seq, jugador, dorsal
