"""League rules for row validation and per-team shirt number allocation."""

from collections import defaultdict

COLUMNS = "nombre posicion edad altura pie fichado equipo_anterior valor_mercado equipo".split()

# Preferred shirt numbers by lowercase position, followed by the valid position and foot values.
PREFERRED_NUMBERS = {
    "portero": [1, 12],
    "defensa": [2, 6],
    "defensa central": [2, 6],
    "lateral izquierdo": [3],
    "lateral derecho": [4],
    "pivote": [5],
    "mediocentro": [8],
    "centrocampista": [8],
    "interior derecho": [8],
    "interior izquierdo": [8],
    "mediocentro ofensivo": [10],
    "mediapunta": [10],
    "extremo derecho": [7, 11],
    "extremo izquierdo": [7, 11],
    "delantero": [9],
    "delantero centro": [9],
}
POSITIONS = [position.capitalize() for position in PREFERRED_NUMBERS]
FEET = ["derecho", "izquierdo", "ambidiestro"]
FALLBACK_NUMBERS = list(range(13, 100))


def pick(row, *columns, **extra_fields):
    return {column: row[column] for column in columns} | extra_fields


def sort_by_seq(rows):
    return sorted(rows, key=lambda row: row["seq"])


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def drop_nulls(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def get_preferred_numbers(position, policy=PREFERRED_NUMBERS):
    return [] if position is None else policy.get(position.lower().strip(" "), [])


def find_first_free_number(position, used_numbers, policy=PREFERRED_NUMBERS):
    return next(
        (
            n
            for n in get_preferred_numbers(position, policy) + FALLBACK_NUMBERS
            if n not in used_numbers
        ),
        None,
    )


def numbered(tables):
    """Left join stored players to their shirt numbers, using None for players without one."""
    numbers = {row["jugador"]: row["dorsal"] for row in tables["shirt_numbers"]}
    return [
        player | {"dorsal": numbers.get(player["nombre"])}
        for player in tables["players"]
    ]


class ShirtNumberAllocator:
    """Allocate shirt numbers and track which are in use in each team."""

    def __init__(self, holders=(), policy=PREFERRED_NUMBERS):
        self.policy, self.held = policy, defaultdict(set)
        for holder in drop_nulls(holders, "equipo", "dorsal"):
            self.held[holder["equipo"]].add(holder["dorsal"])

    def take(self, player):
        number = find_first_free_number(
            player["posicion"], self.held[player["equipo"]], self.policy
        )
        if player["equipo"] is not None:
            self.held[player["equipo"]].add(number)
        return number

    def give_back(self, player):
        self.held[player["equipo"]].discard(player["dorsal"])


def find_rule_violations(row):
    """Return a (rule, column) pair for each constraint that a typed row violates."""
    constraints = {
        "posicion": ("domain", lambda value: value in POSITIONS),
        "pie": ("domain", lambda value: value in FEET),
        "edad": ("range", lambda value: 0 < value < 100),
        "altura": ("range", lambda value: 0 < value < 3),
        "valor_mercado": ("range", lambda value: value >= 0),
    }
    null_violations = [
        ("not_null", name)
        for name in ("nombre", "posicion", "edad")
        if row[name] is None
    ]
    return null_violations + [
        (rule, name)
        for name, (rule, is_valid) in constraints.items()
        if row[name] is not None and not is_valid(row[name])
    ]
