-- Each transferred player's current team and value.
SELECT nombre,
  last(move.equipo ORDER BY move.fichado, move.seq) AS equipo,
  max(move.fichado) AS fichado,
  coalesce(
    arg_max(move.valor_mercado, (move.fichado, move.seq)) FILTER (move.valor_mercado IS NOT NULL),
    max(players.valor_mercado)
  ) AS valor_mercado,
  count(DISTINCT move.seq) AS applied
FROM transfers AS move JOIN players USING (nombre)
WHERE move.fichado IS NOT NULL GROUP BY nombre
