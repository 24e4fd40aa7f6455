"""SparkSession builder for the CLI, and accessors for the session config used by the library."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.kitroom.maxGroupRows"
MAX_LOOKUP_KEYS = "spark.kitroom.maxLookupKeys"
RETAINED_COMMITS = "spark.kitroom.retainedCommits"
ROWS_PER_BUCKET = "spark.kitroom.rowsPerBucket"

_DEFAULTS = {
    MAX_GROUP_ROWS: 50_000,
    MAX_LOOKUP_KEYS: 100_000,
    RETAINED_COMMITS: 3,
    ROWS_PER_BUCKET: 2_000_000,
}


def session_builder(app_name: str = "kitroom") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. Cluster sizing is left to the caller."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed team, name or file is split across tasks."""
    return _get_int_conf(spark, MAX_GROUP_ROWS)


def get_max_lookup_keys(spark: SparkSession) -> int:
    """Return the maximum number of names or teams to fetch by page lookup instead of a scan."""
    return _get_int_conf(spark, MAX_LOOKUP_KEYS)


def get_retained_commits(spark: SparkSession) -> int:
    """Return the number of recent commits that a store keeps readable."""
    return _get_int_conf(spark, RETAINED_COMMITS)


def get_rows_per_bucket(spark: SparkSession) -> int:
    """Return the maximum number of rows per bucket when bucketing a table by key."""
    return _get_int_conf(spark, ROWS_PER_BUCKET)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))
