"""Join two streams: number requests for unknown players, and those players' inserts.

Rows can arrive arbitrarily late, so both sides are persisted in tables. Each micro-batch
recomputes the matches for every name it contains, on either side of the join.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from kitroom.operators.pairing import match_requests
from kitroom.operators.skew import semi_join, anti_join
from kitroom.scratch import materialize
from kitroom.sources.store import Store, Transaction
from kitroom.sources.tables import read_table
from kitroom.streaming.runner import read_feed, run_stream

MATCHES = "request_matches"
MATCH_WINDOW = timedelta(hours=24)
_MATCH_SCHEMA = "seq bigint, jugador string, dorsal int, matches bigint, insert_seq bigint, equipo string"
_UNKNOWN_PLAYER_MESSAGES = "messages_on_unknown_players"


def follow_request_matches(
    spark: SparkSession,
    inbox: str,
    output: str,
    data_dir: str,
    every: str | None = None,
    rows_per_commit: int | None = None,
) -> DataFrame:
    """Match each request for an unknown player to the inserts of that name within 24 hours."""
    store = Store(spark, output)
    requests = read_feed(spark, inbox, "number_requests").withColumnRenamed(
        "jugador", "nombre"
    )
    inserts = read_feed(spark, inbox, "player_inserts").select(
        "seq", "sent_at", "nombre", "equipo"
    )
    messages = (
        requests.withColumn("is_request", lit(True))
        .unionByName(
            inserts.withColumn("is_request", lit(False)), allowMissingColumns=True
        )
        .filter(isnotnull("nombre"))
    )
    stored_names = read_table(spark, data_dir, "players").select("nombre")
    run_stream(
        messages,
        store,
        MATCHES,
        partial(_match_requests_to_inserts, stored_names),
        every,
        rows_per_commit,
    )
    return store.read(MATCHES, if_new=_MATCH_SCHEMA)


def _match_requests_to_inserts(
    stored_names: DataFrame, changes: Transaction, batch: DataFrame
) -> None:
    new_messages = materialize(
        anti_join(batch, semi_join(stored_names, batch, "nombre"), "nombre")
    )
    changes.append(_UNKNOWN_PLAYER_MESSAGES, new_messages)
    messages = changes.read(_UNKNOWN_PLAYER_MESSAGES)
    is_request = col("is_request")
    requests = materialize(
        semi_join(messages.filter(is_request), new_messages, "nombre")
    )
    inserts = semi_join(messages.filter(~is_request), requests, "nombre")
    requests = requests.selectExpr("seq", "sent_at", "nombre AS jugador", "dorsal")
    matches = match_requests(requests, inserts, MATCH_WINDOW)
    changes.upsert(MATCHES, matches.drop("sent_at"), "seq")
