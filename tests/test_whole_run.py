"""End-to-end tests from a small roster file to the text report, with hand-computed results."""

from pathlib import Path

import pytest

from kitroom.cli import main
from kitroom.operators.reports import build_analysis
from kitroom.plans.loading import load_and_analyse
from kitroom.plans.reporting import report_text
from kitroom.sources.tables import read_table, read_tables
from tests.support import rows_of, values, write_deliveries

# These players and clubs are fictional.
ROSTER = """\
n1;Portero;30;1.90;derecho;22/07/2022;Sur;1000000;Norte
n2;Portero;25;1.85;izquierdo;21/07/2022;;500000;Norte
n3;Portero;19;1.88;derecho;01/08/2022;;250000.50;Norte
s1;Portero;27;1.95;derecho;31/07/2022;Norte;2000000.10;Sur
n4;Extremo izquierdo;22;1.70;izquierdo;15/08/2022;;3000000.50;Norte
n5;Extremo derecho;22;1.74;;10/01/2023;;800000;Norte
n6;Extremo derecho;28;;derecho;10/01/2023;;900000;Norte
s2;Defensa;31;1.855;ambidiestro;1/9/2022;"Club; B";0;Sur
s3;Defensa central;24;1.91;derecho;;;700000;Sur
s4;Defensa;26;1.80;derecho;05/09/2022;"";;Sur
l1;Delantero;20;1.80;derecho;02/08/2022;;100000;
l2;Delantero centro;21;1.81;izquierdo;03/01/2023;;2000000.40;
x1;Pivote;33;1.77;derecho;2022-08-30;;12345678901;Asociación Deportiva del Valle Oriental
""".splitlines()

# Trailing spaces are omitted here and verified by asserting on line length.
EXPECTED_REPORT = """\
INFO: -------------------------------------------------------------------------------------------
INFO: -----------------------------ANALISIS DE JUGADORES Y EQUIPOS ------------------------------
INFO: -------------------------------------------------------------------------------------------
INFO: -------------------------------------------------------------------------------------------
INFO: Variable------------------------------Fecha----------Qty--Prom_Edad--Prom_Alt--Valor-----#-
INFO: -------------------------------------------------------------------------------------------
INFO:   Pie: ambidiestro................... 2022-09         1     31.0     1.86     0          1
INFO:   Pie: derecho....................... 2022-07         2     28.5     1.93     2000000    1
INFO:   Pie: derecho....................... 2022-08         3     24.0     1.82     12345678901 2
INFO:   Pie: izquierdo..................... 2022-08         1     22.0     1.70     3000001    1
INFO:   Pie: izquierdo..................... 2023-01         1     21.0     1.81     2000000    2
INFO:  ------------------------------------------------------------------------------------------
INFO:   Asociación Deportiva del Valle Orie 2022-08-30      1     33.0     1.77     12345678901 1
INFO:   Norte.............................. 2022-07-22      4     23.3     1.81     3000001    2
INFO:   Sur................................ 2022-07-31      2     29.0     1.91     2000000    3
INFO:  ------------------------------------------------------------------------------------------
INFO:   Dorsal: 5.......................... 2022-08-30      1     33.0     1.77     12345678901 1
INFO:   Dorsal: 7.......................... 2022-08-15      1     22.0     1.70     3000001    2
INFO:   Dorsal: 1.......................... 2022-07-22      2     28.5     1.93     2000000    3
INFO:   Dorsal: 9.......................... 2022-08-02      2     20.5     1.81     2000000    4
INFO:   Dorsal: 11......................... 2023-01-10      1     22.0     1.74     800000     5
INFO:   Dorsal: 2.......................... 2022-09-01      1     31.0     1.86     0          6
INFO:  ------------------------------------------------------------------------------------------
""".splitlines()


@pytest.fixture(scope="module")
def registry_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("whole run")
    input_dir = write_deliveries(base_dir / "deliveries", {2022: ROSTER})
    load_and_analyse(spark, input_dir, str(base_dir / "registry"), "22/07/2022")
    return str(base_dir / "registry")


def test_assigns_expected_number_to_every_player(spark, registry_dir):
    numbers = dict(read_table(spark, registry_dir, "shirt_numbers").collect())
    numbers_in_file_order = [numbers[line.partition(";")[0]] for line in ROSTER]
    assert numbers_in_file_order == [1, 12, 13, 1, 7, 11, 14, 2, 6, 13, 9, 9, 5]


def test_load_preserves_file_order_and_empty_strings(spark, registry_dir):
    players_df = read_table(spark, registry_dir, "players")
    assert values(players_df, "nombre", order="seq") == [
        line.partition(";")[0] for line in ROSTER
    ]
    assert values(players_df, "equipo_anterior", order="seq")[7:10] == [
        "Club; B",
        None,
        "",
    ]


def test_written_report_matches_expected_text(registry_dir):
    part_files = sorted(Path(registry_dir).glob("report_text/*/part-*"))
    lines = "".join(
        path.read_text(encoding="utf-8") for path in part_files
    ).splitlines()
    assert [line.rstrip() for line in lines] == EXPECTED_REPORT
    assert {len(line) for line in lines if line.startswith("INFO:   ")} == {98, 99}


def test_cutoff_after_all_signings_returns_only_headers_and_separators(
    spark, registry_dir
):
    report_df = report_text(spark, registry_dir, cutoff="11/01/2023")
    assert values(report_df, "line", order="line_no") == [
        line for line in EXPECTED_REPORT if "---" in line
    ]


def test_null_cutoff_returns_empty_analysis(spark, registry_dir):
    assert build_analysis(
        *read_tables(spark, registry_dir, "players", "shirt_numbers"), None
    ).isEmpty()


def test_cli_runs_job_on_upstream_output(spark, registry_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "report_by_team",
            "--data-dir",
            registry_dir,
            "--cutoff",
            "1.1.2023",
            "--save",
            result_path,
        ]
    )
    assert [
        (row["equipo"], row["qty"]) for row in rows_of(spark.read.parquet(result_path))
    ] == [("Norte", 1)]
