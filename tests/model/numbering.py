"""Reference models for allocating shirt numbers and applying the insert and request feeds."""

from collections import Counter, defaultdict

from tests.model.rules import (
    COLUMNS,
    FALLBACK_NUMBERS,
    PREFERRED_NUMBERS,
    ShirtNumberAllocator,
    find_rule_violations,
    sort_by_seq,
    drop_nulls,
    find_first_free_number,
    group_by,
    numbered,
    pick,
    get_preferred_numbers,
)


def allocate_from_scratch(tables, policy=PREFERRED_NUMBERS):
    allocator = ShirtNumberAllocator(policy=policy)
    return [
        player | {"dorsal": allocator.take(player)}
        for player in sort_by_seq(tables["players"])
    ]


def _group_by_team(players):
    return group_by(drop_nulls(players, "equipo"), "equipo").items()


def allocate_numbers(tables):
    return [
        pick(player, "nombre", "equipo", "dorsal")
        for player in allocate_from_scratch(tables)
    ]


def allocate_exhausted(tables):
    for team, squad in _group_by_team(allocate_from_scratch(tables)):
        if unnumbered := [
            player["nombre"] for player in squad if player["dorsal"] is None
        ]:
            player_description = f"el jugador {unnumbered[0]} en el equipo {team}"
            yield {
                "equipo": team,
                "squad": len(squad),
                "unnumbered": len(unnumbered),
                "nombre": unnumbered[0],
                "message": f"No hay dorsales disponibles para {player_description}",
            }


def allocate_by_pool(tables):
    for team, squad in _group_by_team(allocate_from_scratch(tables)):
        for pool, rows in group_by(
            squad, lambda row: (*get_preferred_numbers(row["posicion"]), 0)[0]
        ).items():
            numbers = [row["dorsal"] for row in rows]
            yield {
                "equipo": team,
                "pool": pool,
                "preferred": sum(number in range(13) for number in numbers),
                "fallback": sum(number in FALLBACK_NUMBERS for number in numbers),
                "unnumbered": numbers.count(None),
            }


def allocate_custom_policies(tables):
    for name, rows in group_by(tables["number_policies"], "policy_name").items():
        if all(number in range(1, 100) for row in rows for number in row["preferred"]):
            for player in allocate_from_scratch(
                tables, {row["posicion"]: row["preferred"] for row in rows}
            ):
                yield {"policy_name": name} | pick(player, "nombre", "equipo", "dorsal")


def allocate_incremental(tables):
    names = {None} | {player["nombre"] for player in tables["players"]}
    allocator = ShirtNumberAllocator(numbered(tables))
    for row in sort_by_seq(tables["player_inserts"]):
        if row["nombre"] not in names:
            names.add(row["nombre"])
            yield pick(row, "seq", "nombre", "equipo", dorsal=allocator.take(row))


def backfill_missing_numbers(tables):
    allocator = ShirtNumberAllocator(numbered(tables))
    for player in sort_by_seq(numbered(tables)):
        if player["dorsal"] is None:
            yield pick(player, "nombre", "equipo", dorsal=allocator.take(player))


def repair_number_conflicts(tables):
    allocator = ShirtNumberAllocator(numbered(tables))
    seen = set()
    for row in sort_by_seq(drop_nulls(numbered(tables), "equipo", "dorsal")):
        if (row["equipo"], row["dorsal"]) in seen:
            yield pick(
                row,
                "nombre",
                "equipo",
                old_dorsal=row["dorsal"],
                dorsal=allocator.take(row),
            )
        seen.add((row["equipo"], row["dorsal"]))


def free_numbers(tables):
    for team, squad in _group_by_team(numbered(tables)):
        number_counts = Counter(player["dorsal"] for player in squad)
        yield {
            "equipo": team,
            "squad": len(squad),
            "unnumbered": number_counts[None],
            "free_low": [
                number for number in range(1, 13) if number not in number_counts
            ],
            "free_high": [
                number for number in FALLBACK_NUMBERS if number not in number_counts
            ],
        }


def first_free_number(tables):
    pools = {numbers[0]: position for position, numbers in PREFERRED_NUMBERS.items()}
    for team, squad in _group_by_team(numbered(tables)):
        for pool, position in pools.items():
            number = find_first_free_number(
                position, {player["dorsal"] for player in squad}
            )
            kind = (
                "none" if number is None else "preferred" if number < 13 else "fallback"
            )
            yield {"equipo": team, "pool": pool, "dorsal": number, "kind": kind}


def team_rosters(tables):
    for team, squad in _group_by_team(numbered(tables)):
        squad.sort(
            key=lambda row: (row["dorsal"] is None, row["dorsal"] or 0, row["nombre"])
        )
        for line_num, player in enumerate(squad, start=1):
            player_fields = pick(
                player, "dorsal", "nombre", "posicion", squad=len(squad)
            )
            yield {"equipo": team, "line_num": line_num} | player_fields


def _classify_number_fit(player):
    number = player["dorsal"]
    preferred = get_preferred_numbers(player["posicion"])
    if number is None:
        return "unnumbered"
    if number in preferred:
        return ("first_choice", "second_choice")[preferred.index(number)]
    return "other_low" if number < 13 else "fallback"


def preference_fit(tables):
    allocated_numbers = {
        player["nombre"]: player["dorsal"] for player in allocate_from_scratch(tables)
    }
    fit_categories = "unnumbered first_choice second_choice other_low fallback".split()
    for position, players in group_by(numbered(tables), "posicion").items():
        match_count = sum(
            row["dorsal"] == allocated_numbers[row["nombre"]]
            for row in drop_nulls(players, "dorsal")
        )
        counts = pick(
            Counter(map(_classify_number_fit, players)),
            *fit_categories,
            as_allocated=match_count,
        )
        yield {"posicion": position, "qty": len(players)} | counts


def _apply_inserts(tables):
    names = {player["nombre"] for player in tables["players"]}
    allocator = ShirtNumberAllocator(numbered(tables))
    for row in sort_by_seq(tables["player_inserts"]):
        number = None
        if find_rule_violations(row):
            outcome = "invalid"
        elif row["nombre"] in names:
            outcome = "duplicate"
        elif number := allocator.take(row):
            outcome = "stored"
            names.add(row["nombre"])
        else:
            outcome = "no_number"
        yield row | {"outcome": outcome, "dorsal": number}


def insert_players(tables):
    return [
        pick(r, "seq", "nombre", "equipo", "outcome", "dorsal")
        for r in _apply_inserts(tables)
    ]


def stream_ingest(tables):
    return [
        pick(row, "seq", *COLUMNS, "dorsal")
        for row in _apply_inserts(tables)
        if row["dorsal"]
    ]


def upsert_players(tables):
    valid_rows = [
        row for row in tables["player_inserts"] if not find_rule_violations(row)
    ]
    latest_by_name = {
        row["nombre"]: row
        for row in sorted(valid_rows, key=lambda r: (r["sent_at"], r["seq"]))
    }
    merged = []
    for player in numbered(tables):
        values = pick(latest_by_name.pop(player["nombre"], player), *COLUMNS)
        action = "kept" if values == pick(player, *COLUMNS) else "updated"
        merged.append(values | {"dorsal": player["dorsal"], "action": action})
    allocator = ShirtNumberAllocator(merged)
    for row in sort_by_seq(latest_by_name.values()):
        if number := allocator.take(row):
            merged.append(pick(row, *COLUMNS, dorsal=number, action="inserted"))
    return merged


def _get_number_holders(tables):
    holders = defaultdict(set)
    for player in drop_nulls(numbered(tables), "equipo", "dorsal"):
        holders[player["equipo"], player["dorsal"]].add(player["nombre"])
    return holders


def _evaluate_request(row, teams, holders, numbered_names):
    name = row["jugador"]
    number = row["dorsal"]
    team = teams.get(row["jugador"])
    violations = {
        "taken": team is not None and holders[team, number] - {name},
        "not_null": name is None or number is None,
        "range": number not in range(1, 100),
        "primary_key": name in numbered_names,
        "foreign_key": name not in teams,
    }
    outcome = next(
        (rule for rule, violated in violations.items() if violated), "stored"
    )
    if outcome == "stored":
        numbered_names.add(name)
        holders[team, number].add(name)
    return team, outcome


def apply_both_feeds(tables):
    teams = {player["nombre"]: player["equipo"] for player in tables["players"]}
    holders = _get_number_holders(tables)
    numbered_names = {row["jugador"] for row in tables["shirt_numbers"]}
    sources = "player_inserts", "number_requests"
    rows = [
        row | {"source": source}
        for source in sources
        for row in sort_by_seq(tables[source])
    ]
    for row in sorted(rows, key=lambda row: row["sent_at"]):
        if row["source"] == "number_requests":
            name, number = row["jugador"], row["dorsal"]
            team, outcome = _evaluate_request(row, teams, holders, numbered_names)
        else:
            name, team, number = row["nombre"], row["equipo"], None
            outcome = (
                "invalid"
                if find_rule_violations(row)
                else "duplicate" if name in teams else None
            )
            if not outcome:
                number = find_first_free_number(
                    row["posicion"], {n for n in range(100) if holders[team, n]}
                )
                number = (
                    find_first_free_number(row["posicion"], ())
                    if team is None
                    else number
                )
                outcome = "stored" if number else "no_number"
            if number:
                teams[name] = team
                numbered_names.add(name)
                holders[team, number].add(name)
        yield pick(
            row,
            "source",
            "seq",
            nombre=name,
            equipo=team,
            outcome=outcome,
            dorsal=number,
        )


def insert_numbers(tables):
    teams = {player["nombre"]: player["equipo"] for player in tables["players"]}
    holders = _get_number_holders(tables)
    numbered_names = {row["jugador"] for row in tables["shirt_numbers"]}
    for row in sort_by_seq(tables["number_requests"]):
        team, outcome = _evaluate_request(row, teams, holders, numbered_names)
        yield pick(row, "seq", "jugador", "dorsal", equipo=team, outcome=outcome)


def stream_number_guard(tables):
    stored = [row for row in insert_numbers(tables) if row["outcome"] == "stored"]
    for row in tables["shirt_numbers"] + stored:
        yield pick(row, "jugador", "dorsal", request_seq=row.get("seq"))


def check_number_requests(tables):
    teams = {player["nombre"]: player["equipo"] for player in tables["players"]}
    holders = _get_number_holders(tables)
    seen = {row["jugador"] for row in tables["shirt_numbers"]}
    for row in sort_by_seq(tables["number_requests"]):
        name = row["jugador"]
        number = row["dorsal"]
        team = teams.get(row["jugador"])
        violations = {
            ("not_null", "jugador"): name is None,
            ("not_null", "dorsal"): number is None,
            ("range", "dorsal"): number is not None and number not in range(1, 100),
            ("primary_key", "jugador"): name is not None and name in seen,
            ("foreign_key", "jugador"): name is not None and name not in teams,
            ("taken", "dorsal"): None not in (team, number)
            and holders[team, number] - {name},
        }
        seen.add(name)
        holders[team, number].add(name)
        for (rule, column), violated in violations.items():
            if violated:
                value = None if row[column] is None else str(row[column])
                yield pick(row, "seq", rule=rule, column_name=column, bad_value=value)
