"""Reference models for the player analysis and the reports derived from it."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tests.model.files import load_files_sequentially, read_date
from tests.model.numbering import allocate_from_scratch
from tests.model.rules import COLUMNS, drop_nulls, group_by, numbered, pick

CUTOFF = date(2022, 7, 22)
METRIC_COLUMNS = ("qty", "prom_edad", "prom_alt", "max_valor", "line_num")


def counted(players, cutoff=CUTOFF):
    complete_rows = drop_nulls(players, "fichado", "edad", "altura", "valor_mercado")
    return [player for player in complete_rows if player["fichado"] >= cutoff]


def _build_report_line(section, label, players):
    def mean(column, precision):
        total = sum(Decimal(player[column]) for player in players)
        return (total / len(players)).quantize(Decimal(precision), ROUND_HALF_UP)

    min_date = min(player["fichado"] for player in players)
    max_value = max(player["valor_mercado"] for player in players)
    return {
        "section": section,
        "label": str(label),
        "fecha": min_date.replace(day=1) if section == 1 else min_date,
        "qty": len(players),
        "prom_edad": mean("edad", "0.1"),
        "prom_alt": mean("altura", "0.01"),
        "max_valor": max_value.quantize(Decimal(1), ROUND_HALF_UP),
    }


def _add_line_numbers(lines):
    return [
        line | {"line_num": line_num} for line_num, line in enumerate(lines, start=1)
    ]


def _build_ranked_lines(section, players, column):
    groups = sorted(group_by(drop_nulls(players, column), column).items())
    lines = [
        _build_report_line(section, key, members)
        for key, members in groups
        if section == 2 or key < 13
    ]
    return _add_line_numbers(sorted(lines, key=lambda line: -line["max_valor"]))


def analyse(players, cutoff=CUTOFF):
    """Return the lines of all three sections in report order, given players with shirt numbers."""
    players, lines = counted(players, cutoff), []
    for foot, members in sorted(group_by(drop_nulls(players, "pie"), "pie").items()):
        by_month = group_by(members, lambda player: player["fichado"].replace(day=1))
        lines += _add_line_numbers(
            _build_report_line(1, foot, by_month[month]) for month in sorted(by_month)
        )
    return (
        lines
        + _build_ranked_lines(2, players, "equipo")
        + _build_ranked_lines(3, players, "dorsal")
    )


def player_analysis(tables):
    return analyse(numbered(tables))


stream_player_analysis = player_analysis


def load_and_report(tables):
    return analyse(load_files_sequentially(tables, [])[1])


def report_by_foot_month(tables):
    for line in player_analysis(tables):
        if line["section"] == 1:
            yield {"pie": line["label"], "mes_fichaje": line["fecha"]} | pick(
                line, *METRIC_COLUMNS
            )


def report_by_team(tables):
    for line in _build_ranked_lines(2, counted(tables["players"]), "equipo"):
        yield {"equipo": line["label"], "fecha_min": line["fecha"]} | pick(
            line, *METRIC_COLUMNS
        )


def _build_number_report(players):
    for line in _build_ranked_lines(3, counted(players), "dorsal"):
        yield {"dorsal": int(line["label"]), "fecha_min": line["fecha"]} | pick(
            line, *METRIC_COLUMNS
        )


def report_by_number(tables):
    return _build_number_report(numbered(tables))


def allocate_and_report(tables):
    return _build_number_report(allocate_from_scratch(tables))


def analysis_for_many_cutoffs(tables):
    for request in drop_nulls(tables["report_cutoffs"], "dia"):
        if cutoff := read_date(request["dia"]):
            for line in analyse(numbered(tables), cutoff):
                yield pick(request, "cutoff_id", cutoff=cutoff) | line


def format_report(lines):
    separator = "INFO: " + "-" * 91
    title = "INFO: " + "ANALISIS DE JUGADORES Y EQUIPOS ".rjust(61, "-") + "-" * 30
    headers = "Variable".ljust(38, "-") + "Fecha".ljust(15, "-")
    text = [
        separator,
        title,
        separator,
        separator,
        f"INFO: {headers}Qty--Prom_Edad--Prom_Alt--Valor-----#-",
        separator,
    ]
    for section, prefix in {1: "Pie: ", 2: "", 3: "Dorsal: "}.items():
        for line in (line for line in lines if line["section"] == section):
            label = (prefix + line["label"])[:35].ljust(35, ".")
            date_text = line["fecha"].isoformat()[: 7 if section == 1 else 10]
            cells = zip(
                [label, date_text, *pick(line, *METRIC_COLUMNS).values()],
                [35, 15, 5, 8, 8, 10, 3],
            )
            text.append(
                "INFO:   " + " ".join(str(cell).ljust(width) for cell, width in cells)
            )
        text.append("INFO:  " + "-" * 90)
    return text


def report_text(tables):
    text = format_report(player_analysis(tables))
    return [
        {"line_no": number, "line": line} for number, line in enumerate(text, start=1)
    ]


def _get_exclusion_reason(section, player):
    reasons = {
        "no_date": player["fichado"] is None,
        "before_cutoff": (player["fichado"] or CUTOFF) < CUTOFF,
        "no_value": player["valor_mercado"] is None,
        "no_height": player["altura"] is None,
        "no_foot": section == 1 and player["pie"] is None,
        "no_team": section == 2 and player["equipo"] is None,
        "no_number": section == 3 and player["dorsal"] is None,
        "high_number": section == 3 and (player["dorsal"] or 0) >= 13,
    }
    return next((reason for reason, applies in reasons.items() if applies), "counted")


def report_exclusions(tables):
    for section in (1, 2, 3):
        for reason, count in Counter(
            _get_exclusion_reason(section, row) for row in numbered(tables)
        ).items():
            yield {"section": section, "reason": reason, "qty": count}


def signed_since_extract(tables):
    for row in counted(numbered(tables)):
        yield pick(
            row,
            *COLUMNS,
            mes_fichaje=row["fichado"].replace(day=1),
            dorsal=row["dorsal"],
        )


def top_valued_players(tables):
    for team, squad in group_by(
        drop_nulls(counted(numbered(tables)), "equipo"), "equipo"
    ).items():
        squad.sort(key=lambda player: (-player["valor_mercado"], player["nombre"]))
        for rank, row in enumerate(squad[:3], start=1):
            yield {"equipo": team, "place": rank} | pick(
                row, "nombre", "valor_mercado", "dorsal"
            )


def signing_balance(tables):
    values_in = defaultdict(list)
    values_out = defaultdict(list)
    for player in drop_nulls(tables["players"], "fichado"):
        if (
            player["fichado"] >= CUTOFF
            and player["equipo"] != player["equipo_anterior"]
        ):
            values_in[player["equipo"]].append(player["valor_mercado"] or 0)
            values_out[player["equipo_anterior"]].append(player["valor_mercado"] or 0)
    for team in (values_in.keys() | values_out.keys()) - {None}:
        yield {
            "equipo": team,
            "arrivals": len(values_in[team]),
            "departures": len(values_out[team]),
            "value_in": sum(values_in[team]),
            "value_out": sum(values_out[team]),
            "balance": sum(values_in[team]) - sum(values_out[team]),
        }
