"""Read and restore folders of delivered roster files.

A delivery is a UTF-8 file with any name. It is identified by ``file_name``, its path relative to
the folder, and its ``file_id`` is the name's numeric suffix, if any. Files are read as splittable
text, so a single large file is still read in parallel.

A delivery restored from the ``roster_lines`` archive is also written in parallel. It consists of
part files, each in a subfolder named after the file ID and the part's first line number.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lag,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    repeat,
    replace,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from kitroom.folders import Folder
from kitroom.operators.skew import broadcast_if_small
from kitroom.scratch import materialize
from kitroom.session import get_max_group_rows, get_shuffle_partitions

_PART_FOLDER_PATTERN = r"/delivery=(-?[0-9]+)_from_(-?[0-9]+)/[^/]+\z"
_FILE_NUMBER_PATTERN = r"([0-9]+)(?:\.[A-Za-z][A-Za-z0-9]*)*\z"
_BYTE_ORDER_MARK = "\ufeff"
# In restored part files only, embedded line feeds are escaped so they do not split an archived line.
_ESCAPE = "\ufdd0"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}e", "\n": f"{_ESCAPE}n"}

_FILE_METADATA_FIELDS = {
    "path": "file_path",
    "bytes": "file_size",
    "modified": "file_modification_time",
}
_SPLIT_KEY = ["path", "split_start"]
_SHARDS_PER_TASK = 4


class DeliveryFolder:
    """Reader for the delivery files in a folder and its subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        prefix_pattern = (
            rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{Folder(spark, path).depth}}}/"
        )
        relative_path = f"url_decode(replace(regexp_replace(path, r'{prefix_pattern}', ''), '+', '%2B'))"
        restored_id = (
            f"try_cast(regexp_extract(path, r'{_PART_FOLDER_PATTERN}', 1) AS bigint)"
        )
        suffix_id = f"try_cast(regexp_extract({relative_path}, r'{_FILE_NUMBER_PATTERN}', 1) AS bigint)"
        self._identity = {
            "file_name": expr(
                f"coalesce('roster-' || {restored_id} || '.csv', {relative_path})"
            ),
            "file_id": expr(f"coalesce({restored_id}, {suffix_id})"),
        }

    def files(self, scanned_df: DataFrame | None = None) -> DataFrame:
        """Return each file's name, ID, size, and earliest and latest modification times.

        Covers the files in ``scanned_df`` if given; otherwise lists all files without opening them.
        """
        parts = (
            self._listing()
            if scanned_df is None
            else scanned_df.select(*_FILE_METADATA_FIELDS).distinct()
        )
        return (
            parts.withColumns(self._identity)
            .groupBy(*self._identity)
            .agg(
                zeroifnull(F.sum("bytes")).alias("bytes"),
                F.min("modified").alias("begun"),
                F.max("modified").alias("modified"),
            )
        )

    def scan(
        self, reader: DataFrameReader | DataStreamReader | None = None
    ) -> DataFrame:
        """Read each ``line`` with its ``line_end`` and file metadata, as a batch or a stream."""
        value = col("value")
        without_last_byte = left(value.cast("binary"), octet_length(value) - 1).cast(
            "string"
        )
        lines = (reader or self.spark.read).text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        return lines.select(
            *_file_metadata_columns(),
            col("_metadata.file_block_start").alias("split_start"),
            when(value.endswith("\r"), without_last_byte)
            .otherwise(value)
            .alias("line"),
            when(value.endswith("\r"), "\r\n").otherwise("\n").alias("line_end"),
        ).withColumn("line", _unescape_line())

    def only(self, scanned_df: DataFrame, condition: Column) -> DataFrame:
        """Filter a scan by ``file_name``, ``file_id`` or ``modified``, pruning all other files."""
        return (
            scanned_df.withColumns(self._identity)
            .filter(condition)
            .drop(*self._identity)
        )

    def numbered(
        self, lines: DataFrame, attempts: DataFrame | None = None
    ) -> DataFrame:
        """Add ``file_name``, ``file_id`` and ``line_no`` to the output of :func:`with_ordinals`.

        A task only knows a line's position within its split, so the lines are materialized once
        and joined to a table of per-split offsets. If ``attempts`` is given, only lines from those
        files are kept, and the file's ``attempt`` is added.
        """
        lines = materialize(lines)
        offset_expr = """
            first_line - first_ordinal - line_count
              + sum(line_count) OVER (PARTITION BY path ORDER BY split_start)
        """
        first_line = f"nvl(try_cast(regexp_extract(path, r'{_PART_FOLDER_PATTERN}', 2) AS bigint), 1)"
        splits = (
            lines.groupBy(*_SPLIT_KEY)
            .agg(
                F.min("ordinal").alias("first_ordinal"), count("*").alias("line_count")
            )
            .withColumns(self._identity | {"first_line": expr(first_line)})
            .selectExpr(*_SPLIT_KEY, *self._identity, f"{offset_expr} AS shift")
        )
        if attempts is not None:
            splits = splits.join(attempts.select("file_name", "attempt"), "file_name")
        return (
            lines.join(broadcast_if_small(materialize(splits)), _SPLIT_KEY)
            .withColumn("line_no", expr("ordinal + shift"))
            .drop(*_SPLIT_KEY, "ordinal", "shift")
        )

    def _listing(self) -> DataFrame:
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        # Scans return no rows for empty files, so union in all listed paths without leaving the JVM.
        jvm = self.spark._jvm
        paths = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                files_df._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        all_paths = DataFrame(paths.toDF(), self.spark).toDF("path")
        return files_df.select(*_file_metadata_columns()).unionByName(
            all_paths, allowMissingColumns=True
        )


def with_ordinals(scanned_df: DataFrame) -> DataFrame:
    """Number the scanned lines within each partition. Apply this before any row-level parsing."""
    return scanned_df.drop("bytes", "modified").withColumn(
        "ordinal", monotonically_increasing_id()
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col(f"_metadata.{field}").alias(name)
        for name, field in _FILE_METADATA_FIELDS.items()
    ]


def _escape_line(line: Column) -> Column:
    for character, escaped in _ESCAPE_SEQUENCES.items():
        line = replace(line, lit(character), lit(escaped))
    return line


def _unescape_line() -> Column:
    line = unescaped = col("line")
    for character, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        unescaped = replace(unescaped, lit(escaped), lit(character))
    return when(
        line.contains(_ESCAPE) & col("path").rlike(_PART_FOLDER_PATTERN), unescaped
    ).otherwise(line)


def restore_deliveries(roster_lines: DataFrame, folder: str) -> None:
    """Restore archived lines to files in a new folder, writing missing lines as blank lines.

    Part files are grouped into a few shards per task, because Spark launches a separate listing
    task for each subfolder of a large folder.
    """
    num_partitions = get_shuffle_partitions(roster_lines.sparkSession)
    line_no, line = col("line_no"), col("line")
    first_line = line_no - pmod(
        line_no - 1, lit(get_max_group_rows(roster_lines.sparkSession))
    )
    prev_line_no = lag(line_no).over(
        Window.partitionBy("shard", "delivery").orderBy(line_no)
    )
    missing_count = (line_no - coalesce(prev_line_no + 1, first_line)).cast("int")
    # Reading strips a part file's leading BOM and a line's trailing carriage return, so double them.
    text = concat_ws(
        "",
        when(
            (line_no == first_line) & line.startswith(_BYTE_ORDER_MARK),
            _BYTE_ORDER_MARK,
        ),
        repeat(lit("\n"), missing_count),
        _escape_line(line),
        when(line.endswith("\r"), "\r"),
    )
    (
        roster_lines.withColumn("delivery", concat_ws("_from_", "file_id", first_line))
        .withColumn(
            "shard", pmod(xxhash64("delivery"), lit(_SHARDS_PER_TASK * num_partitions))
        )
        .repartition(num_partitions, "shard")
        .withColumn("text", text)
        .sortWithinPartitions("shard", "delivery", "line_no")
        .select("shard", "delivery", "text")
        .write.partitionBy("shard", "delivery")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
