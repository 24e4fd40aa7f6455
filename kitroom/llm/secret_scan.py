"""Scan texts for credentials incrementally, so that no rule scans the same content twice.

Every version of every file is a content-addressed blob, keyed by its SHA-256. A persistent ledger
records the result of each rule version for each blob, including scans with no findings. A run scans
only the pairs missing from the ledger, and joins the findings back to all paths that reference the
blob. The ledger stores only offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from kitroom.llm.corpus import lookup_table, text_or_empty
from kitroom.operators.skew import join_aggregate
from kitroom.scratch import materialize, release
from kitroom.sources.store import Store

LEDGER = "scanned_blobs"
_LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start:long,end:long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    A match is dropped if its capturing ``group`` has fewer than ``min_length`` characters. The
    pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest of the rule, so that any edit triggers a rescan of all blobs by only this rule."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Credentials that can be identified by their published formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
    SecretRule(
        "service_token", r"(?=[gxs])(?:gh[opsur]_|xox[abpr]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``path_columns`` of every row with the ``findings`` in its ``text``.

    A finding has ``kind``, ``start`` and ``end`` (exclusive), in code points. Findings are sorted
    by start, then in the order of ``rules``. A null text is treated as empty. Duplicate rows are
    scanned once and all reported. Each run appends to the ledger in ``ledger_dir`` atomically.
    """
    store = Store(versions.sparkSession, ledger_dir)
    blobs = versions.select(
        struct(*path_columns).alias("path"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty(),
    )
    paths = materialize(blobs.drop("text"))
    pending_scans = materialize(
        _find_pending_scans(paths, _read_ledger_entries(store, rules), rules)
    )
    if not pending_scans.isEmpty():
        texts = blobs.select("blob", "text")
        if LEDGER in store:
            texts = texts.join(
                lookup_table(pending_scans.select("blob")), "blob", "left_semi"
            )
        with store.transaction() as txn:
            txn.append(LEDGER, _scan(texts, pending_scans, rules))
    release(pending_scans)
    return join_aggregate(
        paths, _aggregate_findings(_read_ledger_entries(store, rules), rules), "blob"
    ).select("path.*", coalesce("findings", array()).alias("findings"))


def _rule_versions(rules: Sequence[SecretRule]) -> list[str]:
    return [rule.version for rule in rules]


def _read_ledger_entries(store: Store, rules: Sequence[SecretRule]) -> DataFrame:
    ledger = store.read(LEDGER, if_new=_LEDGER_SCHEMA)
    return ledger.filter(col("rule_version").isin(_rule_versions(rules)))


def _find_pending_scans(
    paths: DataFrame, entries: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return each ``blob`` that still needs scanning, with its ``pending`` rule versions."""
    completed_scans = entries.groupBy("blob").agg(
        collect_list("rule_version").alias("seen")
    )
    pending_versions = array_except(
        lit(_rule_versions(rules)), coalesce("seen", array())
    )
    return (
        paths.select("blob")
        .distinct()
        .join(completed_scans, "blob", "left")
        .select("blob", pending_versions.alias("pending"))
        .filter(size("pending") > 0)
    )


def _scan(
    texts: DataFrame, pending_scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return a ledger entry per pending (blob, rule) pair, reusing one partitioning by blob."""
    scans = array(
        *(
            when(
                array_contains("pending", rule.version),
                struct(
                    lit(rule.version).alias("rule_version"),
                    _rule_matches(rule).alias("hits"),
                ),
            )
            for rule in dict.fromkeys(rules)
        )
    )
    cumulative_window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = struct((col("end") - col("hit.length")).alias("start"), "end")
    return (
        texts.dropDuplicates(["blob"])
        .join(pending_scans, "blob")
        .select("blob", inline(array_compact(scans)))
        .select("blob", "rule_version", posexplode_outer("hits").alias("number", "hit"))
        .withColumn(
            "end", F.sum(col("hit.gap") + col("hit.length")).over(cumulative_window)
        )
        .groupBy("blob", "rule_version")
        .agg(sort_array(collect_list(when(col("hit.counts"), span))).alias("spans"))
    )


def _rule_matches(rule: SecretRule) -> Column:
    """Return each match's preceding ``gap``, ``length`` and minimum-length flag (``counts``)."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    matches = transform(
        parts,
        lambda part: struct(
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    return when(col("text").rlike(rule.pattern), matches)


def _aggregate_findings(entries: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    kinds = lit([rule.kind for rule in rules])
    rule_index = (
        array_position(lit(_rule_versions(rules)), col("rule_version")) - 1
    ).cast("int")
    sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
    findings = transform(
        sorted_spans,
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return (
        entries.select("blob", rule_index.alias("rank"), inline("spans"))
        .groupBy("blob")
        .agg(findings.alias("findings"))
    )
