-- Names that belong to no stored player.
WITH mentions AS (
  SELECT 'shirt_numbers' AS table_name, jugador AS nombre FROM shirt_numbers
  UNION ALL SELECT 'number_requests', jugador FROM number_requests
  UNION ALL SELECT 'transfers', nombre FROM transfers
)
SELECT table_name, nombre, count(*) AS n_rows
FROM mentions ANTI JOIN players USING (nombre)
WHERE nombre IS NOT NULL GROUP BY ALL
