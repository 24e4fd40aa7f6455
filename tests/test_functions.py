"""Boundary tests for column expressions. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from kitroom.days import parse_date
from kitroom.functions.conversion import convert_to_type
from kitroom.functions.csv_fields import split_fields
from kitroom.functions.measures import compute_measures
from kitroom.functions.names import normalize_name
from kitroom.league import FALLBACK_NUMBERS, POOLS, PREFERRED_NUMBERS, SHIRT_NUMBERS
from kitroom.operators.records import check_lines
from kitroom.schema import PLAYER_COLUMNS, PLAYER_TYPES
from tests.model import files
from tests.odd_league import EDGE_CASE_FIELDS
from tests.support import make_df, line


def evaluate(spark, expression, texts):
    return dict(
        make_df(spark, "text string", zip(texts)).select("text", expression).collect()
    )


def generate_all_strings(alphabet, max_length):
    return [
        "".join(t)
        for size in range(max_length + 1)
        for t in product(alphabet, repeat=size)
    ]


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = generate_all_strings('a";', 8)
    assert evaluate(spark, split_fields("text"), lines) == {
        t: files.split(t) for t in lines
    }


def test_split_fields_handles_very_long_quoted_field(spark):
    text = '"' + 'ab"";' * 200_000 + '";end'
    assert evaluate(spark, split_fields("text"), [text])[text] == [
        'ab";' * 200_000,
        "end",
    ]


@pytest.mark.parametrize("column", files.FIELD_PARSERS)
def test_type_conversion_matches_reference_model(spark, column):
    parts = ["0", "1", "02", "13", "29", "123", "0000", "2023", "2024"]
    dates = map("".join, product(parts, "/-.", parts, "/- ", parts))
    texts = [
        *EDGE_CASE_FIELDS[column],
        *(dates if column == "fichado" else generate_all_strings("059+-.e ", 5)),
    ]
    expected = {text: files.FIELD_PARSERS[column](text.strip(" ")) for text in texts}
    assert (
        evaluate(spark, convert_to_type("text", PLAYER_TYPES[column]), texts)
        == expected
    )


@pytest.mark.parametrize("column", ["altura", "valor_mercado"])
def test_decimal_conversion_handles_extreme_exponents(spark, column):
    exponents = [*range(2**31 - 4, 2**31 + 3), 2**63, 10**400]
    expected = dict.fromkeys(
        [f"0.{'0' * 30}15e31", f"15{'0' * 30}E-31"], Decimal("1.50")
    )
    for mantissa, exponent in product(["1", "12", "-9.99", ".001", "0.0"], exponents):
        expected[f"{mantissa}e{exponent}"] = None if float(mantissa) else 0
        expected[f"{mantissa}E-{exponent}"] = 0
    assert (
        evaluate(spark, convert_to_type("text", PLAYER_TYPES[column]), list(expected))
        == expected
    )


def test_values_are_rounded_before_validation(spark):
    cases_by_defect = {
        None: {
            "edad": "1 99",
            "altura": "0.005 2.994",
            "valor_mercado": "-0.004",
            "nombre": '""',
        },
        "invalid": {
            "edad": "0 100",
            "altura": "0.004 2.995",
            "valor_mercado": "-0.005",
        },
        "bad_type": {
            "edad": '25.0 ""',
            "altura": "1,85 10",
            "fichado": "07/22/2022 22/07/22",
        },
        "malformed": {"equipo": 'one;more "open'},
    }
    valid_record = dict(zip(PLAYER_COLUMNS, line("Ana").split(";")))
    expected = {
        ";".join((valid_record | {column: text}).values()): defect
        for defect, fields in cases_by_defect.items()
        for column, texts in fields.items()
        for text in texts.split()
    }
    validated_df = check_lines(make_df(spark, "line string", zip(expected)))
    assert dict(validated_df.select("line", "defect").collect()) == expected


def test_mean_just_below_midpoint_rounds_down_for_large_groups(spark):
    count = 10**12
    totals_df = make_df(
        spark,
        "qty bigint, years bigint, centimetres bigint, top_value decimal(15, 2)",
        [
            (count, 2325 * count // 100 - 1, 1805 * count // 10 - 1, Decimal("0.49")),
            (count, 2325 * count // 100, 1805 * count // 10, Decimal("0.50")),
        ],
    )
    assert [
        tuple(map(str, row[1:]))
        for row in totals_df.select(compute_measures()).collect()
    ] == [
        ("23.2", "1.80", "0"),
        ("23.3", "1.81", "1"),
    ]


def test_normalize_name_only_changes_accents_case_and_whitespace(spark):
    expected = {
        " ÑANDÚ \tPe\u0301rez\u00a0": "nandu perez",
        "D'Øre, Ł.": "d'øre, ł.",
        None: None,
    }
    assert evaluate(spark, normalize_name("text"), expected) == expected


@pytest.mark.parametrize("text", ["02/07/2022", " 2.7.2022 ", "02-07-2022", "2022-7-2"])
def test_parse_date_accepts_day_first_and_year_first_formats(text):
    assert parse_date(text) == date(2022, 7, 2)


@pytest.mark.parametrize(
    "text", ["", "07/22/2022", "31/04/2022", "22/07/22", "2022/07/22"]
)
def test_parse_date_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_pools_and_fallback_cover_each_shirt_number_exactly_once():
    assert set(POOLS.values()) == set(PREFERRED_NUMBERS.values())
    assert sorted(sum(POOLS.values(), tuple(FALLBACK_NUMBERS))) == list(SHIRT_NUMBERS)
