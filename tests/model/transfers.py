"""Reference model that applies transfers sequentially."""

from collections import Counter, defaultdict
from datetime import date

from tests.model.reports import report_by_team
from tests.model.rules import (
    COLUMNS,
    drop_nulls,
    find_first_free_number,
    group_by,
    numbered,
    pick,
)


def _get_sorted_transfers(tables):
    names = {player["nombre"] for player in tables["players"]}
    deduplicated = {
        row["seq"]: row for row in drop_nulls(tables["transfers"], "fichado")
    }.values()
    matched = [row for row in deduplicated if row["nombre"] in names]
    return sorted(matched, key=lambda row: (row["fichado"], row["seq"]))


def merge_transfers(tables):
    players = {
        row["nombre"]: pick(row, *COLUMNS, applied=0) for row in tables["players"]
    }
    for transfer in _get_sorted_transfers(tables):
        player = players[transfer["nombre"]]
        player.update(fichado=transfer["fichado"], applied=player["applied"] + 1)
        if transfer["valor_mercado"] is not None:
            player["valor_mercado"] = transfer["valor_mercado"]
        if transfer["equipo"] != player["equipo"]:
            player.update(equipo_anterior=player["equipo"], equipo=transfer["equipo"])
    return list(players.values())


def stream_transfers(tables):
    updated = [player for player in merge_transfers(tables) if player["applied"]]
    return [
        pick(row, "nombre", "equipo", "fichado", "valor_mercado", "applied")
        for row in updated
    ]


def refresh_team_report(tables):
    old_ranks = {row["equipo"]: row["line_num"] for row in report_by_team(tables)}
    for row in report_by_team({"players": merge_transfers(tables)}):
        yield row | {"old_line_num": old_ranks.get(row["equipo"])}


def conflicts_after_transfers(tables):
    final_teams = {
        player["nombre"]: player["equipo"] for player in merge_transfers(tables)
    }
    holders = drop_nulls(numbered(tables), "dorsal")
    before = Counter((row["equipo"], row["dorsal"]) for row in holders)
    after = group_by(holders, lambda row: (final_teams[row["nombre"]], row["dorsal"]))
    for (team, number), rows in after.items():
        arrivals = sum(row["equipo"] != team for row in rows)
        if team is not None and len(rows) > 1 and arrivals:
            counts = dict(
                holders=len(rows),
                arrivals=arrivals,
                holders_before=before[team, number],
            )
            yield {"equipo": team, "dorsal": number} | counts


def player_team_history(tables):
    transfers = group_by(_get_sorted_transfers(tables), "nombre")
    for player in tables["players"]:
        teams, starts = [player["equipo"]], [None]
        for day, team in {
            t["fichado"]: t["equipo"] for t in transfers[player["nombre"]]
        }.items():
            if team != teams[-1]:
                teams.append(team)
                starts.append(day)
        for spell, (team, start, end) in enumerate(
            zip(teams, starts, [*starts[1:], None]), 1
        ):
            yield pick(
                player,
                "nombre",
                spell=spell,
                equipo=team,
                valid_from=start,
                valid_to=end,
            )


def squads_as_of(tables, day=date(2024, 1, 1)):
    for spell in drop_nulls(player_team_history(tables), "equipo"):
        if (spell["valid_from"] or date.min) <= day < (spell["valid_to"] or date.max):
            yield pick(spell, "equipo", "nombre", "valid_from", "valid_to")


def transfer_and_renumber(tables):
    players = {player["nombre"]: player for player in numbered(tables)}
    holders = defaultdict(Counter)
    for player in players.values():
        holders[player["equipo"]][player["dorsal"]] += 1
    for transfer in _get_sorted_transfers(tables):
        player, team = players[transfer["nombre"]], transfer["equipo"]
        if team == player["equipo"]:
            continue
        old_values = {"old_equipo": player["equipo"], "old_dorsal": player["dorsal"]}
        number = find_first_free_number(
            player["posicion"], () if team is None else +holders[team]
        )
        holders[player["equipo"]][player["dorsal"]] -= 1
        holders[team][number] += 1
        player.update(equipo=team, dorsal=number)
        yield pick(transfer, "seq", "nombre", **old_values, equipo=team, dorsal=number)
