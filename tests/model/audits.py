"""Reference models for data quality checks and monitoring of the stored tables and feeds."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from os.path import commonprefix
from unicodedata import category, normalize

from tests.model.rules import (
    COLUMNS,
    POSITIONS,
    find_rule_violations,
    sort_by_seq,
    drop_nulls,
    group_by,
    numbered,
    pick,
    get_preferred_numbers,
)

# Python treats these four separators as whitespace, but Unicode does not.
NOT_WHITE_SPACE = "\x1c\x1d\x1e\x1f"


def _stored_names(tables):
    return {player["nombre"] for player in tables["players"]}


def check_column_rules(tables):
    for row in tables["player_inserts"]:
        for rule, column in find_rule_violations(row):
            value = None if row[column] is None else str(row[column])
            yield pick(row, "seq", rule=rule, column_name=column, bad_value=value)


def check_primary_key(tables):
    originals = {
        player["nombre"]: player | {"seq": None} for player in tables["players"]
    }
    for row in sort_by_seq(drop_nulls(tables["player_inserts"], "nombre")):
        original = originals.setdefault(row["nombre"], row)
        if original is not row:
            yield pick(row, "seq", "nombre") | {
                "clash": "stored" if original["seq"] is None else "feed",
                "first_seq": original["seq"],
                "identical": pick(row, *COLUMNS) == pick(original, *COLUMNS),
            }


def _count_unknown_names(tables, table, column):
    known_names = _stored_names(tables) | {None}
    return Counter(
        row[column] for row in tables[table] if row[column] not in known_names
    )


def check_foreign_key(tables):
    foreign_keys = {
        "shirt_numbers": "jugador",
        "number_requests": "jugador",
        "transfers": "nombre",
    }
    for table, column in foreign_keys.items():
        for name, count in _count_unknown_names(tables, table, column).items():
            yield {"table_name": table, "nombre": name, "n_rows": count}


def check_functional_dependency(tables):
    holders = sort_by_seq(drop_nulls(numbered(tables), "equipo", "dorsal"))
    for rows in group_by(holders, lambda row: (row["equipo"], row["dorsal"])).values():
        if len(rows) > 1:
            holder_fields = {
                "first_holder": rows[0]["nombre"],
                "last_holder": rows[-1]["nombre"],
            }
            yield pick(rows[0], "equipo", "dorsal", holders=len(rows), **holder_fields)


def audit_registry(tables):
    numbers = tables["shirt_numbers"]
    conflicts = check_functional_dependency(tables)
    counts = Counter(
        ("players", *rule)
        for row in tables["players"]
        for rule in find_rule_violations(row)
    )
    number_violations = {
        ("range", "dorsal"): sum(row["dorsal"] not in range(1, 100) for row in numbers),
        ("foreign_key", "jugador"): _count_unknown_names(
            tables, "shirt_numbers", "jugador"
        ).total(),
        ("taken", "dorsal"): sum(conflict["holders"] - 1 for conflict in conflicts),
    }
    counts.update(
        {("shirt_numbers", *rule): count for rule, count in number_violations.items()}
    )
    for (table, rule, column), count in (+counts).items():
        yield {
            "table_name": table,
            "rule": rule,
            "column_name": column,
            "n_rows": count,
        }


def position_preferences(tables):
    rows = drop_nulls(tables["player_inserts"], "posicion")
    for position, count in Counter(row["posicion"] for row in rows).items():
        yield {
            "posicion": position,
            "n_rows": count,
            "normalized": position.lower().strip(" "),
            "preferred": get_preferred_numbers(position),
            "allowed": position in POSITIONS,
        }


def fold(name):
    unaccented = "".join(c for c in normalize("NFD", name) if category(c) != "Mn")
    normalized = "".join(
        " " if c.isspace() and c not in NOT_WHITE_SPACE else c
        for c in unaccented.lower()
    )
    return " ".join(filter(None, normalized.split(" ")))


def name_variants(tables):
    for normalized_name, rows in group_by(
        sort_by_seq(tables["players"]), lambda row: fold(row["nombre"])
    ).items():
        if len(rows) > 1:
            group_fields = {
                "folded": normalized_name,
                "variants": len(rows),
                "first_nombre": rows[0]["nombre"],
            }
            yield from (pick(row, "nombre", **group_fields) for row in rows)


def team_spelling_conflicts(tables):
    holders = drop_nulls(numbered(tables), "equipo", "dorsal")
    groups = group_by(holders, lambda row: (fold(row["equipo"]), row["dorsal"]))
    for (team, number), rows in groups.items():
        if (spelling_count := len({row["equipo"] for row in rows})) > 1:
            yield {
                "folded": team,
                "dorsal": number,
                "spellings": spelling_count,
                "holders": len(rows),
            }


def _one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + 1 :] in (right[prefix_len:], right[prefix_len + 1 :])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def suggest_player_matches(tables):
    names_by_length = group_by(_stored_names(tables), len)
    for name, count in _count_unknown_names(
        tables, "number_requests", "jugador"
    ).items():
        candidates = (
            stored
            for delta in (-1, 0, 1)
            for stored in names_by_length[len(name) + delta]
        )
        matches = [stored for stored in candidates if _one_edit_apart(name, stored)]
        suggestion = min(matches, default=None)
        yield {
            "jugador": name,
            "n_rows": count,
            "candidates": len(matches),
            "suggestion": suggestion,
        }


def within_edits(left, right, edits):
    if abs(len(left) - len(right)) > edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return not (left and right) or any(
        within_edits(*pair, edits - 1) for pair in suffix_pairs
    )


def _get_valid_fields(row):
    invalid_columns = {column for _, column in find_rule_violations(row)}
    return {
        name: row[name]
        for name in COLUMNS
        if row[name] is not None and name not in invalid_columns
    }


def _attributes_match(left, right):
    def is_within_tolerance(name, tolerance):
        return (
            name not in left
            or name not in right
            or abs(left[name] - right[name]) <= tolerance
        )

    feet = {side["pie"] for side in (left, right) if "pie" in side}
    return (
        is_within_tolerance("edad", 1)
        and is_within_tolerance("altura", Decimal("0.02"))
        and len(feet) < 2
    )


def reconcile_scout_reports(tables):
    stored = [
        (fold(row["nombre"]), _get_valid_fields(row), row) for row in tables["players"]
    ]
    for report in tables["scout_reports"]:
        name, valid_fields = fold(report["nombre"] or ""), _get_valid_fields(report)
        candidates = [
            (key, row)
            for key, fields, row in stored
            if key and _attributes_match(valid_fields, fields)
        ]
        matches_by_distance = (
            [row for key, row in candidates if within_edits(name, key, n)]
            for n in range(3)
        )
        nearest = next(filter(None, matches_by_distance), []) if name else []
        result = pick(
            report, "seq", "nombre", outcome="new", jugador=None, differs=None
        )
        if not name:
            result["outcome"] = "no_name"
        elif len(nearest) == 1:
            diff_columns = [
                column
                for column, value in valid_fields.items()
                if value != nearest[0][column]
            ]
            result |= {
                "outcome": "matched",
                "jugador": nearest[0]["nombre"],
                "differs": diff_columns,
            }
        elif nearest:
            result["outcome"] = "ambiguous"
        elif any(key == name for key, _, _ in stored):
            result["outcome"] = "namesake"
        yield result


def join_players_numbers(tables):
    for row in drop_nulls(numbered(tables), "dorsal"):
        yield {column: row[column] for column in (*COLUMNS, "dorsal")}


def lookup_players(tables):
    players_by_name = {row["nombre"]: row for row in numbered(tables)}
    teams = group_by(drop_nulls(players_by_name.values(), "equipo", "dorsal"), "equipo")
    for name in {row["jugador"] for row in tables["number_requests"]} - {None}:
        row = players_by_name.get(name, {})
        team_numbers = sorted(
            {teammate["dorsal"] for teammate in teams.get(row.get("equipo"), ())}
        )
        details = {column: row.get(column) for column in (*COLUMNS[1:], "dorsal")}
        yield {
            "nombre": name,
            "found": bool(row),
            **details,
            "team_numbers": team_numbers if row else None,
        }


def stream_violation_windows(tables):
    for day, rows in group_by(
        tables["player_inserts"], lambda row: row["sent_at"].date()
    ).items():
        violations = [{rule for rule, _ in find_rule_violations(row)} for row in rows]
        yield {
            "sent_day": day,
            "n_rows": len(rows),
            "invalid_rows": sum(map(bool, violations)),
            "null_rows": sum("not_null" in rules for rules in violations),
            "domain_rows": sum("domain" in rules for rules in violations),
            "range_rows": sum("range" in rules for rules in violations),
        }


def stream_capacity_alerts(tables):
    squads, alerted_teams = defaultdict(set), set()
    for player in tables["players"]:
        squads[player["equipo"]].add(player["nombre"])
    for row in sort_by_seq(drop_nulls(tables["player_inserts"], "nombre", "equipo")):
        squad = squads[row["equipo"]]
        squad.add(row["nombre"])
        if len(squad) > 88 and row["equipo"] not in alerted_teams:
            alerted_teams.add(row["equipo"])
            yield pick(row, "equipo", "seq", "nombre", squad=len(squad))


def stream_match_requests(tables):
    inserts = group_by(sort_by_seq(tables["player_inserts"]), "nombre")
    known_names = _stored_names(tables)
    for row in drop_nulls(tables["number_requests"], "jugador"):
        if row["jugador"] not in known_names:
            matches = [
                insert
                for insert in inserts[row["jugador"]]
                if abs(insert["sent_at"] - row["sent_at"]) <= timedelta(hours=24)
            ]
            first_match = matches[0] if matches else {}
            match_fields = {
                "insert_seq": first_match.get("seq"),
                "equipo": first_match.get("equipo"),
            }
            yield pick(
                row, "seq", "jugador", "dorsal", matches=len(matches), **match_fields
            )


def build_transfer_graph(tables):
    """Return all clubs and one (origin, target) edge per player who moved between two clubs."""
    team_pairs = [
        (player["equipo_anterior"], player["equipo"]) for player in tables["players"]
    ]
    clubs = {team for pair in team_pairs for team in pair} - {None, "", "Sin club"}
    return sorted(clubs), [
        (a, b) for a, b in team_pairs if a != b and a in clubs and b in clubs
    ]


def signing_network_groups(tables):
    clubs, edges = build_transfer_graph(tables)
    neighbours, visited = defaultdict(set), set()
    for origin, target in edges:
        neighbours[origin].add(target)
        neighbours[target].add(origin)
    for root in clubs:
        component, frontier = set(), {root} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbour for club in frontier for neighbour in neighbours[club]
            } - component
        visited |= component
        yield from (
            {"equipo": club, "market": root, "clubs": len(component)}
            for club in component
        )
