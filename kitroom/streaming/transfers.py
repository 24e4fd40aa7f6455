"""Track each transferred player's current team and value, handling late and duplicate events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kitroom.operators.skew import semi_join
from kitroom.operators.transfers import (
    post_transfer_columns,
    to_player_states,
    deduplicate_transfers,
    merge_states,
)
from kitroom.scratch import materialize
from kitroom.sources.store import Store, Transaction
from kitroom.sources.tables import read_table
from kitroom.streaming.runner import read_feed, run_stream

CURRENT_TEAMS = "current_teams"
_SEEN_TRANSFERS = "seen_transfers"
_OUTPUT_COLUMNS = ("nombre", "equipo", "fichado", "valor_mercado")


def follow_transfers(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Maintain the current team and market value of each transferred player in ``data_dir``."""
    store = Store(spark, output)
    players = read_table(spark, data_dir, "players").select(*_OUTPUT_COLUMNS)
    transfers = read_feed(spark, inbox, "transfers")
    run_stream(
        transfers,
        store,
        CURRENT_TEAMS,
        partial(_apply_transfer_batch, players),
        every,
        rows_per_commit,
    )
    output_schema = players.withColumn("applied", lit(0).cast("long")).schema
    return store.read(CURRENT_TEAMS, if_new=output_schema).select(output_schema.names)


def _apply_transfer_batch(
    players: DataFrame, changes: Transaction, batch: DataFrame
) -> None:
    seen_transfers = changes.read(
        _SEEN_TRANSFERS, only=batch.select("seq"), if_new="seq bigint"
    )
    new_transfers = materialize(
        deduplicate_transfers(batch).join(seen_transfers, "seq", "left_anti")
    )
    state_updates = to_player_states(new_transfers).selectExpr(
        "nombre", "last_move", "last_value", "1 AS applied"
    )
    previous_states = changes.read(
        CURRENT_TEAMS, only=new_transfers.select("nombre"), if_new=state_updates.schema
    )
    merged_states = merge_states(
        previous_states.select(state_updates.columns).unionByName(state_updates),
        F.sum("applied").alias("applied"),
    )
    updated_players = (
        semi_join(players, new_transfers, "nombre")
        .join(merged_states, "nombre")
        .withColumns(post_transfer_columns())
    )
    changes.upsert(CURRENT_TEAMS, updated_players, "nombre")
    changes.append(_SEEN_TRANSFERS, new_transfers.select("seq"))
