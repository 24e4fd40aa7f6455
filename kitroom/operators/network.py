"""Transfer graph with clubs as nodes and player transfers as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, struct

from kitroom.functions.names import club_or_null
from kitroom.operators.components import connected_components
from kitroom.operators.pagerank import pagerank
from kitroom.scratch import materialize


def build_club_edges(players: DataFrame) -> DataFrame:
    """Count transfers from ``origin`` to ``target``, adding a zero-weight self-loop per club."""
    previous = club_or_null("equipo_anterior")
    current = club_or_null("equipo")
    edges = (
        struct(origin.alias("origin"), target.alias("target"))
        for origin, target in (
            (previous, current),
            (previous, previous),
            (current, current),
        )
    )
    return materialize(
        players.select(inline(array(*edges)))
        .dropna()
        .groupBy("origin", "target")
        .agg(count_if(col("origin") != col("target")).alias("weight"))
    )


def find_transfer_markets(players: DataFrame) -> DataFrame:
    """Return each club's market: the smallest club name and the size of its connected component."""
    edges = build_club_edges(players).select(
        col("origin").alias("a"), col("target").alias("b")
    )
    return connected_components(edges).toDF("equipo", "market", "clubs")


def compute_club_pagerank(players: DataFrame) -> DataFrame:
    """Compute each club's PageRank, with transfers as edges from previous to current club."""
    return pagerank(build_club_edges(players)).toDF("equipo", "score")
