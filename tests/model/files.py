"""Reference models for parsing and loading roster files."""

import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tests.model.rules import (
    COLUMNS,
    ShirtNumberAllocator,
    find_rule_violations,
    group_by,
    numbered,
    pick,
)

LINE_KEY = ("file_id", "line_no")


def split(line):
    """Split a line into fields character by character. Return None if a quote is unclosed."""
    fields, text, in_quotes, pos = [], None, False, 0
    while pos < len(line):
        if in_quotes and line.startswith('""', pos):
            text, pos = text + '"', pos + 1
        elif line[pos] == '"':
            text, in_quotes = text or "", not in_quotes
        elif line[pos] == ";" and not in_quotes:
            fields.append(text)
            text = None
        else:
            text = (text or "") + line[pos]
        pos += 1
    return None if in_quotes else [*fields, text]


def read_integer(text):
    digits = text[1:] if text[:1] in "+-" else text
    if digits.isascii() and digits.isdigit() and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def parse_decimal(text, limit):
    try:
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if set(text) <= set("0123456789+-.eE") and abs(value) < limit else None


def _date_or_none(year, month, day):
    is_numeric = all(part.isascii() and part.isdigit() for part in (year, month, day))
    if not (is_numeric and len(year) == 4 and len(month) <= 2 and len(day) <= 2):
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_date_candidates(text):
    """Parse the text as ISO, day-first and month-first dates, with None for each failed parse."""
    parts = re.split("[/.-]", text.strip(" "))
    if len(parts) != 3:
        return None, None, None
    first, second, third = parts
    iso = _date_or_none(*parts) if text.count("-") == 2 else None
    return iso, _date_or_none(third, second, first), _date_or_none(third, first, second)


def read_date(text):
    iso, day_first, _ = parse_date_candidates(text)
    return iso or day_first


FIELD_PARSERS = {
    "edad": read_integer,
    "altura": lambda text: parse_decimal(text, 10),
    "fichado": read_date,
    "valor_mercado": lambda text: parse_decimal(text, 10**13),
}


def records(tables):
    """Yield each record in order with its source line, raw fields, typed fields and error type."""
    for line in sorted(
        tables["roster_lines"], key=lambda row: (row["file_id"], row["line_no"])
    ):
        if line["line_no"] == 1 or not line["line"]:
            continue
        fields = split(line["line"])
        malformed = fields is None or len(fields) != 9
        raw = dict.fromkeys(COLUMNS) if malformed else dict(zip(COLUMNS, fields))
        columns_to_parse = [name for name in FIELD_PARSERS if raw[name] is not None]
        typed = raw | {
            name: FIELD_PARSERS[name](raw[name].strip(" ")) for name in columns_to_parse
        }
        failed_columns = [name for name in columns_to_parse if typed[name] is None]
        errors = {
            "malformed": malformed,
            "bad_type": failed_columns,
            "invalid": find_rule_violations(typed),
        }
        error_type = next((name for name, found in errors.items() if found), None)
        yield line | typed | dict(
            text=raw, malformed=malformed, failed=failed_columns, defect=error_type
        )


def get_well_formed_records(tables):
    return [record for record in records(tables) if not record["malformed"]]


def csv_load(tables):
    return [
        pick(r, *LINE_KEY, **r["text"], malformed=r["malformed"])
        for r in records(tables)
    ]


def typed_coercion(tables):
    return [
        pick(record, *LINE_KEY, *COLUMNS, "failed")
        for record in get_well_formed_records(tables)
    ]


def _classify_date_format(text):
    if text is None:
        return "missing"
    iso, day_first, month_first = parse_date_candidates(text)
    if iso:
        return "iso"
    if day_first:
        return "ambiguous" if month_first not in (None, day_first) else "day_first"
    return "month_first" if month_first else "unreadable"


def date_order_audit(tables):
    date_formats = "missing iso ambiguous day_first month_first unreadable".split()
    for file_id, rows in group_by(get_well_formed_records(tables), "file_id").items():
        counts = Counter(_classify_date_format(row["text"]["fichado"]) for row in rows)
        yield {"file_id": file_id} | pick(counts, *date_formats)


def load_files_sequentially(tables, stored):
    """Return the load outcome of each file and the players added by successful loads."""
    names = {player["nombre"] for player in stored}
    allocator = ShirtNumberAllocator(stored)
    records_by_file = group_by(records(tables), "file_id")
    outcomes = []
    added = []
    for file_id in sorted({line["file_id"] for line in tables["roster_lines"]}):
        rows = [
            row | {"dorsal": allocator.take(row)} for row in records_by_file[file_id]
        ]
        incoming_names = {row["nombre"] for row in rows}
        rejection_reasons = {
            "bad_record": any(row["defect"] for row in rows),
            "duplicate": len(incoming_names) < len(rows) or incoming_names & names,
            "no_number": any(row["dorsal"] is None for row in rows),
        }
        outcome = next(
            (reason for reason, applies in rejection_reasons.items() if applies),
            "loaded",
        )
        outcomes.append({"file_id": file_id, "records": len(rows), "outcome": outcome})
        if outcome == "loaded":
            names |= incoming_names
            added += rows
        else:
            for row in rows:
                allocator.give_back(row)
    return outcomes, added


def load_roster_files(tables):
    _, added = load_files_sequentially(tables, numbered(tables))
    return [pick(row, *LINE_KEY, *COLUMNS, "dorsal") for row in added]


def stream_roster_files(tables):
    _, added = load_files_sequentially(tables, [])
    return [pick(row, *LINE_KEY, "nombre", "equipo", "dorsal") for row in added]


def account_for_files(tables):
    for file in load_files_sequentially(tables, numbered(tables))[0]:
        added_count = file["records"] if file["outcome"] == "loaded" else 0
        yield file | {"players_added": added_count, "numbers_added": added_count}


def load_with_quarantine(tables):
    names = {player["nombre"] for player in tables["players"]}
    allocator = ShirtNumberAllocator(numbered(tables))
    for row in records(tables):
        outcome = row["defect"] or (row["nombre"] in names and "duplicate")
        number = None
        if not outcome:
            names.add(row["nombre"])
            number = allocator.take(row)
            outcome = "stored" if number else "no_number"
        yield pick(row, *LINE_KEY, "nombre", "equipo", outcome=outcome, dorsal=number)


def load_violations(tables):
    names = {player["nombre"] for player in tables["players"]}
    allocator = ShirtNumberAllocator(numbered(tables))
    for row in records(tables):
        violations = [("malformed", "line")]
        if not row["malformed"]:
            violations = [("type", column) for column in row["failed"]]
            violations += [
                violation
                for violation in find_rule_violations(row)
                if violation[1] not in row["failed"]
            ]
            if row["nombre"] is not None and row["nombre"] in names:
                violations.append(("primary_key", "nombre"))
            names.add(row["nombre"])
        if not violations and allocator.take(row) is None:
            violations = [("no_number", "dorsal")]
        raw_values = row["text"] | {"line": row["line"], "dorsal": None}
        for rule, column in violations:
            yield pick(
                row,
                *LINE_KEY,
                rule=rule,
                column_name=column,
                bad_value=raw_values[column]
            )


def csv_multiline_round_trip(tables):
    return [pick(player, *COLUMNS) for player in tables["players"]]
