"""Incremental secret scanning of all file versions, cached by content hash and rule version.

Each text is identified by its SHA-256, called its *blob*. A cache (the ledger) records which rule
versions have scanned which blobs, along with their findings. Only uncached pairs are scanned, so
unchanged files, duplicates and reverted edits cost one hash, and changing a rule reruns only that
rule. Everything runs in Spark expressions, and the cache stores offsets, never the secrets.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    desc,
    expr,
    lit,
    struct,
)

from staylens.llm.corpus import prepare_lookup_table, deduplicate_by_key, text_or_empty
from staylens.llm.spans import find_matches, build_regex_scan
from staylens.operators.joins import apply_bloom_filter
from staylens.operators.rows import create_empty_df
from staylens.sources.files import exists
from staylens.workspace import new_unique_path, stored

# Paths vary in length, so a row counts toward the broadcast limit once per this many bytes.
BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class Rule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    ``cue`` is a substring of every match, used as a prefilter to skip texts that cannot match.
    Matches that fail the ``check`` regex are dropped, and their text is not rescanned.
    """

    kind: str
    pattern: str
    cue: str = ""
    check: str = ""

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that any change to it invalidates its cached findings."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(?=[pst]|ap)(?:password|passwd|secret|token|api_?key)"
        r"""["']? *+[:=] *+["']?[a-z0-9+/_.=-]++""",
        check=r"""^[^:=]*+[:=] *+["']?+.{8}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}+", cue="AKIA"),
    Rule("hex", r"[0-9a-f]{32,}+"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}KEY-----",
        cue="PRIVATE KEY",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}+", cue="_"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}+", cue="xox"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}", cue="AIza"),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", cue=".eyJ"
    ),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", cue="://"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobScanCache:
    """An append-only Parquet table with one entry per blob and scan.

    Each entry stores the applied rule versions together with their findings, so an interrupted
    scan cannot mark a blob as scanned without recording its findings.
    """

    SCHEMA = (
        "blob binary, rules array<string>, "
        "findings array<struct<rule string, start long, end long>>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def entries(self) -> DataFrame:
        """Return all cache entries."""
        if not exists(self._spark, self._path):
            return create_empty_df(self._spark, self.SCHEMA)
        return self._spark.read.schema(self.SCHEMA).parquet(self._path)

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the ``blobs`` that need scanning, with the pending rule versions in ``rules``."""
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(expr("flatten(collect_set(rules)) AS seen"))
        )
        rule_versions = lit([rule.version for rule in rules])
        return (
            blobs.join(scanned, "blob", "left")
            .withColumn("rules", array_except(rule_versions, coalesce("seen", array())))
            .filter("size(rules) > 0")
            .drop("seen")
        )

    def record(self, entries: DataFrame) -> None:
        """Append the entries from one scan."""
        entries.select("blob", "rules", "findings").write.parquet(
            self._path, mode="append"
        )

    def findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the findings (``blob``, ``kind``, ``start``, ``end``) for these rule versions."""
        return (
            self.entries()
            .selectExpr("blob", "inline(findings)")
            .filter(col("rule").isin([rule.version for rule in rules]))
            .selectExpr(
                "blob", "regexp_replace(rule, '@[^@]*$', '') AS kind", "start", "end"
            )
            .distinct()
        )


def find_secrets(
    versions: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    ledger_path: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per detected secret: the ``keys``, ``kind``, ``start`` and ``end``.

    ``versions`` has a ``text`` column identified by ``keys``, such as a path and a revision. Reuse
    the same ``ledger_path`` across runs to scan incrementally; if omitted, a new cache is created.

    Findings of different kinds may overlap. Null and empty texts have none, and long texts are not
    truncated. Duplicate keys resolve to the text that sorts last, and rows whose keys are all null
    are dropped. Other columns are ignored, and empty input returns no rows.
    """
    spark = versions.sparkSession
    cache = BlobScanCache(spark, ledger_path or new_unique_path(spark, "ledger"))
    valid_versions = versions.dropna(how="all", subset=list(keys))
    texts = valid_versions.select(struct(*keys).alias("place"), text_or_empty())
    texts = deduplicate_by_key(texts, "place", "text")
    locations = stored(
        texts.selectExpr("place", "unhex(sha2(text, 256)) AS blob"), "blobs"
    )
    blobs = locations.groupBy("blob").agg(expr("min(place) AS place"))
    pending = stored(cache.unseen(blobs, rules), "unseen-blobs")
    if not pending.isEmpty():
        findings = _scan_texts(_with_pending_rules(texts, locations, pending), rules)
        cache.record(pending.join(findings, "place", "left"))
    return locations.join(cache.findings(rules), "blob").select(
        "place.*", "kind", "start", "end"
    )


def _with_pending_rules(
    texts: DataFrame, locations: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return one text per ``pending`` blob, with the ``rules`` that still need to run on it.

    Most texts need the same rules: all on the first run, one after a rule change, and otherwise
    none. Only the exceptions are joined, which avoids shuffling the texts if there are few of them.
    """
    pending_rules = locations.join(pending, "place", "left").selectExpr(
        "place", "coalesce(rules, array()) AS rules"
    )
    most_common = (
        pending_rules.groupBy("rules")
        .count()
        .orderBy(desc("count"), "rules")
        .first()
        .rules
    )
    most_common_col = lit(most_common).cast("array<string>")
    overrides = prepare_lookup_table(
        pending_rules.filter(col("rules") != most_common_col),
        "due-rules",
        entries=f"ceil(octet_length(to_json(struct(place, rules))) / {BYTES_PER_ENTRY})",
    )
    if not most_common:
        texts = apply_bloom_filter(texts, pending, "place")
    return (
        texts.join(overrides, "place", "left")
        .withColumn("rules", coalesce("rules", most_common_col))
        .filter("size(rules) > 0")
    )


def _scan_texts(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each row's pending rules and return ``findings`` for each ``place`` that has any."""

    def should_scan(rule: Rule) -> Column:
        return array_contains("rules", rule.version) & col("text").contains(rule.cue)

    matches = find_matches(
        texts,
        "place",
        [build_regex_scan(r.version, r.pattern, should_scan(r)) for r in rules],
    )
    for rule in rules:
        if rule.check:
            matches = matches.filter(
                (col("kind") != rule.version) | col("value").rlike(rule.check)
            )
    findings = expr("collect_list(struct(kind AS rule, start, end)) AS findings")
    return matches.groupBy("place").agg(findings)
