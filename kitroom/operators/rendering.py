"""Render the analysis as a fixed-width text report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    rpad,
    to_char,
)

from kitroom.functions.measures import MEASURES
from kitroom.operators.reports import BY_FOOT, BY_NUMBER, BY_TEAM, SECTIONS

# Report layout: the banner, the separator that ends each section, and the data line format.
BANNER = (
    "INFO: " + "-" * 91,
    "INFO: " + "-" * 29 + "ANALISIS DE JUGADORES Y EQUIPOS " + "-" * 30,
    "INFO: " + "-" * 91,
    "INFO: " + "-" * 91,
    "INFO: Variable"
    + "-" * 30
    + "Fecha"
    + "-" * 10
    + "Qty--Prom_Edad--Prom_Alt--Valor-----#-",
    "INFO: " + "-" * 91,
)
SECTION_RULE = "INFO:  " + "-" * 90
LINE_FORMAT = "INFO:   %-35s %-15s %-5s %-8s %-8s %-10s %-3s"
LABEL_WIDTH = 35
LABEL_PREFIXES = {BY_FOOT: "Pie: ", BY_TEAM: "", BY_NUMBER: "Dorsal: "}
DATE_FORMATS = {BY_FOOT: "yyyy-MM", BY_TEAM: "yyyy-MM-dd", BY_NUMBER: "yyyy-MM-dd"}


def render_report(analysis: DataFrame) -> DataFrame:
    """Render the report as ``(line_no, line)``. Empty input still gets the banner and separators."""
    section_sizes = dict(analysis.groupBy("section").count().take(len(SECTIONS)))
    static_lines = dict(enumerate(BANNER, start=1))
    section_offsets = {}
    for section in SECTIONS:
        section_offsets[section] = max(static_lines)
        static_lines[section_offsets[section] + section_sizes.get(section, 0) + 1] = (
            SECTION_RULE
        )

    line_no = _lookup_by_section(section_offsets) + col("position")
    data_lines = _with_position_in_section(analysis).select(
        line_no.alias("line_no"), _format_data_line().alias("line")
    )
    return data_lines.unionByName(_lines_to_df(analysis.sparkSession, static_lines))


def _lookup_by_section(values: dict[int, int | str]) -> Column:
    return element_at(lit([values[section] for section in SECTIONS]), col("section"))


def _with_position_in_section(analysis: DataFrame) -> DataFrame:
    """Add each row's ``position`` within its section.

    Only the first section restarts its numbering and needs a window. It is small, with one row per
    foot and month.
    """
    is_by_foot = col("section") == BY_FOOT
    section_window = Window.partitionBy("section").orderBy("label", "line_num")
    return (
        analysis.filter(is_by_foot)
        .withColumn("position", row_number().over(section_window))
        .unionByName(
            analysis.filter(~is_by_foot).withColumn("position", col("line_num"))
        )
    )


def _format_data_line() -> Column:
    return format_string(
        LINE_FORMAT,
        rpad(concat(_lookup_by_section(LABEL_PREFIXES), "label"), LABEL_WIDTH, "."),
        to_char("fecha", _lookup_by_section(DATE_FORMATS)),
        *(col(name).cast("string") for name in (*MEASURES, "line_num")),
    )


def _lines_to_df(spark: SparkSession, lines: dict[int, str]) -> DataFrame:
    line_map = map_from_arrays(lit(list(lines)), lit(list(lines.values())))
    return spark.tvf.explode(line_map).toDF("line_no", "line")
