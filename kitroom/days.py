"""Parsing of date arguments, such as the report cutoff."""

import re
from datetime import date

from kitroom.functions.conversion import DAY_FIRST_DATE, ISO_DATE


def parse_date(text: str) -> date:
    """Parse a day-first or ISO date, as used in roster files. Raise ``ValueError`` otherwise."""
    if match := re.fullmatch(DAY_FIRST_DATE, text):
        day, month, year = map(int, match.groups())
    elif match := re.fullmatch(ISO_DATE, text):
        year, month, day = map(int, match.groups())
    else:
        raise ValueError(f"{text!r} is neither day/month/year nor year-month-day")
    try:
        return date(year, month, day)
    except ValueError as error:
        raise ValueError(
            f"{text!r} is no existing date (the day comes first)"
        ) from error
