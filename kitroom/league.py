"""League constants: positions, dominant foot values, shirt numbers and the reporting cutoff."""

# Shirt numbers for each valid position, in preference order.
PREFERRED_NUMBERS = {
    "Portero": (1, 12),
    "Defensa": (2, 6),
    "Defensa central": (2, 6),
    "Lateral izquierdo": (3,),
    "Lateral derecho": (4,),
    "Pivote": (5,),
    "Mediocentro": (8,),
    "Centrocampista": (8,),
    "Interior derecho": (8,),
    "Interior izquierdo": (8,),
    "Mediocentro ofensivo": (10,),
    "Mediapunta": (10,),
    "Extremo derecho": (7, 11),
    "Extremo izquierdo": (7, 11),
    "Delantero": (9,),
    "Delantero centro": (9,),
}
POSITIONS = tuple(PREFERRED_NUMBERS)

# Valid dominant foot values.
FEET = ("derecho", "izquierdo", "ambidiestro")

# Valid shirt numbers, and the fallback range used when a player's preferred numbers are taken.
SHIRT_NUMBERS = range(1, 100)
FALLBACK_NUMBERS = range(13, 100)
LOW_NUMBERS = range(SHIRT_NUMBERS.start, FALLBACK_NUMBERS.start)

# A pool is a distinct preference list, keyed by its first number. Pools are disjoint from each
# other and from the fallback range, so allocation can rank players instead of searching.
POOLS = {numbers[0]: numbers for numbers in PREFERRED_NUMBERS.values()}
NO_POOL = 0

# Maximum squad size for which allocation succeeds with any mix of valid positions.
SAFE_SQUAD_SIZE = len(FALLBACK_NUMBERS) + min(map(len, POOLS.values()))

# Rejection message templates, formatted with (player, team) and (number, team) respectively.
NO_NUMBER_MESSAGE = "No hay dorsales disponibles para el jugador %s en el equipo %s"
NUMBER_TAKEN_MESSAGE = "El dorsal %s ya está asignado a otro jugador en el equipo %s"

# Placeholder team values that mean "no club" in the signing network.
NO_CLUB_VALUES = ("", "Sin club")

# By default, reports include players signed on or after this day-first date.
DEFAULT_CUTOFF = "22/07/2022"
