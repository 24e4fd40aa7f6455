"""A materialized team report that is updated incrementally from transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from kitroom.days import parse_date
from kitroom.league import DEFAULT_CUTOFF
from kitroom.operators.batches import compute_batch_boundaries, split_at_boundaries
from kitroom.operators.reports import (
    rank_teams,
    filter_recent_signings,
    compute_team_totals,
)
from kitroom.operators.skew import semi_join, anti_join
from kitroom.operators.transfers import (
    post_transfer_columns,
    to_player_states,
    merge_states,
)
from kitroom.scratch import materialize, resolve_output_folder, scratch_scope
from kitroom.sources.store import Store
from kitroom.sources.tables import read_tables

_REPORT_TABLE = "team_report"
_OPENING_REPORT_TABLE = "opening_team_report"
_TOTALS_TABLE = "team_totals"
_TRANSFER_STATE_TABLE = "movers"


class TeamReport:
    """The team report for a fixed set of ``players`` and cutoff, materialized on first use.

    A maximum cannot be retracted when a player leaves, so each batch recomputes the affected teams.
    Storing each transferred player's latest move and value handles late and duplicate transfers.
    """

    def __init__(self, store: Store, players: DataFrame, cutoff: date):
        self._store, self._cutoff = store, cutoff
        self._players = players.drop("seq", "posicion", "pie", "equipo_anterior")
        if _REPORT_TABLE not in store:
            with scratch_scope(store.spark), store.transaction() as txn:
                txn.replace(_TOTALS_TABLE, compute_team_totals(players, cutoff))
                txn.replace(_REPORT_TABLE, rank_teams(txn.read(_TOTALS_TABLE)))
                schema = txn.read(_REPORT_TABLE).schema
                txn.create(_OPENING_REPORT_TABLE, schema, txn.paths(_REPORT_TABLE))

    def take_in(self, transfers: DataFrame) -> None:
        """Apply one batch of transfers, updating, inserting and deleting report rows."""
        with scratch_scope(self._store.spark), self._store.transaction() as txn:
            player_states = materialize(self._movers(transfers))
            teams = array("equipo", "previous_team", "last_move.equipo")
            affected_teams = player_states.select(explode(teams).alias("equipo"))
            txn.upsert(
                _TRANSFER_STATE_TABLE, player_states.drop("previous_team"), "nombre"
            )

            updated_totals = compute_team_totals(
                self._members(affected_teams, txn.read(_TRANSFER_STATE_TABLE)),
                self._cutoff,
            )
            unchanged_totals = anti_join(
                txn.read(_TOTALS_TABLE), affected_teams.toDF("label"), "label"
            )
            txn.replace(_TOTALS_TABLE, unchanged_totals.unionByName(updated_totals))
            txn.replace(_REPORT_TABLE, rank_teams(txn.read(_TOTALS_TABLE)))

    def with_opening_ranks(self) -> DataFrame:
        """Return the current report with each team's pre-transfer rank as ``old_line_num``."""
        initial_report = self._store.read(_OPENING_REPORT_TABLE)
        old_ranks = initial_report.select(
            "equipo", col("line_num").alias("old_line_num")
        )
        return self._store.read(_REPORT_TABLE).join(old_ranks, "equipo", "left")

    def _movers(self, transfers: DataFrame) -> DataFrame:
        """Return the batch's players with their merged state and their team from prior batches."""
        incoming = to_player_states(transfers).select(
            "nombre", "last_move", "last_value"
        )
        existing = self._store.read(
            _TRANSFER_STATE_TABLE,
            only=incoming.select("nombre"),
            if_new=incoming.schema,
        )
        existing = existing.selectExpr(
            *incoming.columns, "last_move.equipo AS previous_team"
        )
        states = merge_states(
            existing.unionByName(incoming, allowMissingColumns=True),
            F.max("previous_team").alias("previous_team"),
        )
        return semi_join(self._players, incoming, "nombre").join(states, "nombre")

    def _members(self, teams: DataFrame, player_states: DataFrame) -> DataFrame:
        stored = semi_join(
            filter_recent_signings(self._players, self._cutoff), teams, "equipo"
        )
        transferred = player_states.withColumns(post_transfer_columns()).select(
            stored.columns
        )
        return anti_join(stored, player_states, "nombre").unionByName(
            semi_join(transferred, teams, "equipo")
        )


def refresh_team_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    batches: int = 2,
) -> DataFrame:
    """Materialize the team report, apply transfers in batches, and return old and new ranks."""
    players, transfers = read_tables(spark, data_dir, "players", "transfers")
    report = TeamReport(
        Store(spark, resolve_output_folder(spark, output)), players, parse_date(cutoff)
    )
    for batch in split_at_boundaries(
        transfers, "seq", compute_batch_boundaries(transfers, "seq", batches)
    ):
        report.take_in(batch)
    return report.with_opening_ranks()
