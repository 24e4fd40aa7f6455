"""Emit one alert per team when its squad exceeds the size that guarantees a free shirt number."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from kitroom.league import SAFE_SQUAD_SIZE
from kitroom.operators.skew import top_n_per_group, semi_join, anti_join
from kitroom.scratch import materialize
from kitroom.sources.store import Store, Transaction
from kitroom.sources.tables import read_table
from kitroom.streaming.runner import read_feed, run_stream

ALERTS = "capacity_alerts"
_ALERT_SCHEMA = "equipo string, seq bigint, nombre string, squad bigint"
_OPENING_SIZES = "opening_squad_sizes"
_REGISTRATIONS = "registrations"


def follow_capacity(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Emit an alert for the insert that takes a team past 88 names, including stored players."""
    store = Store(spark, output)
    members = read_table(spark, data_dir, "players").select("equipo", "nombre").dropna()
    if _OPENING_SIZES not in store:
        store.save(
            _OPENING_SIZES, members.groupBy("equipo").agg(count("*").alias("squad"))
        )
    inserts = (
        read_feed(spark, inbox, "player_inserts")
        .select("equipo", "seq", "nombre")
        .dropna()
    )
    run_stream(
        inserts,
        store,
        ALERTS,
        partial(_emit_capacity_alerts, members),
        every,
        rows_per_commit,
    )
    return store.read(ALERTS, if_new=_ALERT_SCHEMA)


def _emit_capacity_alerts(
    members: DataFrame, changes: Transaction, inserts: DataFrame
) -> None:
    """Append a micro-batch's new registrations and capacity alerts.

    A team triggers its alert by its 89th distinct name at the latest, so later names are skipped.
    """
    first_inserts = inserts.groupBy("equipo", "nombre").agg(F.min("seq").alias("seq"))
    candidates = top_n_per_group(
        first_inserts, ["equipo"], ["seq"], SAFE_SQUAD_SIZE + 1
    )
    candidates = materialize(
        anti_join(candidates, changes.read(ALERTS, if_new=_ALERT_SCHEMA), "equipo")
    )

    registered = changes.read(_REGISTRATIONS, if_new=_ALERT_SCHEMA)
    known_players = members.unionByName(registered.select(members.columns))
    known_players = semi_join(known_players, candidates, "equipo", "nombre").withColumn(
        "is_known", lit(True)
    )
    squad_sizes = changes.read(_OPENING_SIZES).unionByName(
        registered.select("equipo", "squad")
    )
    squad_sizes = (
        semi_join(squad_sizes, candidates, "equipo")
        .groupBy("equipo")
        .agg(F.max("squad").alias("before"))
    )

    is_new = isnull("is_known")
    running_new_count = count_if(is_new).over(
        Window.partitionBy("equipo").orderBy("seq")
    )
    running_sizes = materialize(
        candidates.join(known_players, ["equipo", "nombre"], "left")
        .join(squad_sizes, "equipo", "left")
        .withColumn("squad", zeroifnull("before") + running_new_count)
    )
    alerts = top_n_per_group(
        running_sizes.filter(col("squad") > SAFE_SQUAD_SIZE), ["equipo"], ["seq"], 1
    )
    changes.append(
        _REGISTRATIONS, running_sizes.filter(is_new).select(registered.columns)
    )
    changes.append(ALERTS, alerts.select(registered.columns))
