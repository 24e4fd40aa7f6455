"""File exports for downstream systems and users: player CSV, monthly extracts and the text report."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kitroom.folders import Folder
from kitroom.schema import PLAYER_COLUMNS, PLAYER_TYPES, columns

# The CSV dialect of roster files.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL if unset, which would drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "dd/MM/yyyy",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so cap the file size to limit what a single task must read.
_PLAYERS_PER_FILE = 1_000_000


def get_next_export_path(spark: SparkSession, folder: str) -> str:
    """Return the next numbered subfolder, so repeated exports neither fail nor overwrite."""
    format_name = "{:08d}".format
    return f"{folder}/{format_name(Folder(spark, folder).last_number(format_name) + 1)}"


def write_players_csv(players: DataFrame, folder: str) -> None:
    """Write the nine player columns to a new folder of CSV files, each with a header."""
    writer = players.select(*PLAYER_COLUMNS).write.options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", _PLAYERS_PER_FILE).csv(folder, emptyValue='""')


def read_players_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_players_csv` losslessly, failing on malformed records."""
    # Spark reads "" as null by default, so set nullValue to a sentinel that cannot occur in the data.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(columns(**PLAYER_TYPES)).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")


def write_by_month(signings: DataFrame, folder: str) -> DataFrame:
    """Write signings partitioned by ``mes_fichaje`` and read them back.

    Rebalancing writes a single file for a small month and splits a large month across tasks.
    """
    signings.hint("rebalance", "mes_fichaje").write.partitionBy("mes_fichaje").parquet(
        folder
    )
    written_df = signings.sparkSession.read.schema(signings.schema).parquet(folder)
    return written_df.select(signings.columns)


def write_text(lines: DataFrame, folder: str) -> None:
    """Write ``(line_no, line)`` rows as UTF-8 files that form the full text in file name order."""
    lines.orderBy("line_no").select("line").write.text(folder)
