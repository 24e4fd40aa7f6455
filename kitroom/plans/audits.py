"""Read-only data-quality checks on the stored tables and the feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from kitroom.functions.rules import PLAYER_RULES
from kitroom.operators import spellings, validation
from kitroom.operators.identities import resolve_identities
from kitroom.operators.records import convert_lines, is_record
from kitroom.operators.scouting import reconcile
from kitroom.operators.skew import spread
from kitroom.operators.typos import with_suggestions
from kitroom.schema import PLAYER_COLUMNS
from kitroom.scratch import materialize
from kitroom.sources.tables import read_table, read_tables

# Foreign key column of each table that references players by name.
_NAME_COLUMNS = {
    "shirt_numbers": "jugador",
    "number_requests": "jugador",
    "transfers": "nombre",
}


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing, unknown or out-of-range value in the insert feed."""
    inserts = read_table(spark, data_dir, "player_inserts")
    return validation.find_violations(inserts, ["seq"], PLAYER_RULES)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts with a duplicate name, distinguishing exact duplicates from conflicts."""
    return validation.find_duplicate_names(
        *read_tables(spark, data_dir, "player_inserts", "players")
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in the shirt number table and the feeds that match no stored player."""
    player_references = reduce(
        DataFrame.unionByName,
        (
            read_table(spark, data_dir, table).select(
                lit(table).alias("table_name"), col(column).alias("nombre")
            )
            for table, column in _NAME_COLUMNS.items()
        ),
    )
    players = read_table(spark, data_dir, "players")
    return validation.find_unknown_names(
        player_references, "nombre", players, "table_name"
    )


def check_functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shirt numbers duplicated within a team, which unvalidated writes can introduce."""
    return validation.find_shared_numbers(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )


def audit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each constraint. An empty result means no violations."""
    return validation.count_registry_violations(
        *read_tables(spark, data_dir, "players", "shirt_numbers")
    )


def position_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's position spellings, showing which are invalid only due to case or padding."""
    return spellings.summarize_position_spellings(
        read_table(spark, data_dir, "player_inserts")
    )


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names that differ only in case, spacing or accents and so pass the key check."""
    return spellings.find_name_variants(spread(read_table(spark, data_dir, "players")))


def team_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shirt number conflicts hidden by inconsistent spellings of a team name."""
    players, numbers = read_tables(spark, data_dir, "players", "shirt_numbers")
    return spellings.find_team_spelling_conflicts(players, numbers)


def suggest_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests that match no player, suggest a stored name that is one edit away."""
    requests, players = read_tables(spark, data_dir, "number_requests", "players")
    unknown_names = materialize(
        validation.find_unknown_names(requests, "jugador", players)
    )
    return with_suggestions(unknown_names, "jugador", players)


def resolve_player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution across stored players, inserts and file records.

    Returns one row per stored player, insert and well-formed record. Its ``record_id`` is the
    source followed by the row's ``seq``, or by its file ID and line number.
    """
    tables = read_tables(spark, data_dir, "players", "player_inserts", "roster_lines")
    players, inserts, lines = map(spread, tables)
    file_records = convert_lines(lines.filter(is_record())).filter(~col("malformed"))
    records = (
        _to_identity_records(players, "players", "seq")
        .unionByName(_to_identity_records(inserts, "player_inserts", "seq"))
        .unionByName(
            _to_identity_records(file_records, "roster_lines", "file_id", "line_no")
        )
    )
    return resolve_identities(records).select(
        "source", "record_id", "nombre", "equipo", "person_id", "records"
    )


def reconcile_scout_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scout report to a stored player and report discrepancies with the registry.

    A report matches a player on any team whose normalized name is within two edits, age within a
    year and height within 2 cm, and whose foot is the same. Missing values do not prevent a match.
    """
    return reconcile(
        *map(spread, read_tables(spark, data_dir, "scout_reports", "players"))
    )


def _to_identity_records(rows: DataFrame, source: str, *key: str) -> DataFrame:
    return rows.select(
        lit(source).alias("source"),
        concat_ws(":", lit(source), *key).alias("record_id"),
        *PLAYER_COLUMNS,
    )
