"""URL allowlist and blocklist filtering by hash-prefix matching.

Each URL is expanded into every (host suffix, path prefix) pair that could match a rule. These
candidates are equi-joined to the rules on the first four bytes of their SHA-256, then checked
against the full digest to rule out collisions. Bloom filters on the rules' hosts and hash prefixes
prune candidates during the scan, so a large rule set adds little to the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    sha2,
    startswith,
    substring,
    unhex,
)

from staylens.llm.corpus import ascii_lower, deduplicate_by_key
from staylens.operators.joins import apply_bloom_filter
from staylens.workspace import store_with_metrics

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each page's URL against the rules and return one verdict per page.

    Output columns: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by``.

    ``rules`` has ``host``, ``path`` and ``verdict`` and may be of any size. A rule matches its host
    and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence; ties
    go to the longer host, then to ``block``. ``rule`` is that rule's host and path concatenated.

    If no rule matches the original URL, ``rule`` is null and matching falls back to the normalised
    URL to prevent bypasses: user info, port and trailing dots are stripped from the host, and an
    empty path becomes ``/``. ``decided_by`` is the rule that set the verdict in either case. If
    nothing matches, it is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or verdict
    are ignored, rules without a path match every path, and rules are deduplicated.

    Pages with a null id are dropped and the rest are deduplicated by id, keeping the greatest URL.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    rules, metrics = store_with_metrics(
        _hash_rules(rules),
        "url-rules",
        labels="coalesce(max(size(split(host, '[.]'))), 1)",
        lengths="array_join(collect_set(length(path)), ', ')",
        invalid=f"max(if(verdict IN {VERDICTS}, NULL, verdict))",
    )
    if default not in VERDICTS or metrics["invalid"] is not None:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    urls = _parse_urls(
        deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
    )
    precedence = "as_written, length(rule) AS rule_chars, length(host) AS host_chars, verdict, rule"
    # Use startswith: an equality would make the full digest a join key, shuffled with every pair.
    digest_matches = startswith(_hash_host_path("host_suffix", "path_prefix"), "digest")
    suffixes = _explode_host_suffixes(urls, metrics["labels"])
    candidates = apply_bloom_filter(
        suffixes, rules.selectExpr("host AS host_suffix"), "host_suffix"
    )
    best_matches = (
        apply_bloom_filter(
            _with_path_prefixes(candidates, metrics["lengths"] or "0"), rules, "prefix"
        )
        .join(rules, "prefix")
        .filter(digest_matches)
        .groupBy("page_id")
        .agg(expr(f"max(struct({precedence})) AS winner"))
    )
    return urls.join(best_matches, "page_id", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "if(winner.as_written, winner.rule, NULL) AS rule",
        f"coalesce(winner.verdict, '{default}') AS verdict",
        "winner.rule AS decided_by",
    )


def _hash_host_path(host: str, path: str) -> Column:
    # "?" is an unambiguous separator because it cannot occur in a URL's host or path.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _hash_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .select(
            ascii_lower("host").alias("host"),
            expr("coalesce(path, '') AS path"),
            "verdict",
        )
        .groupBy("host", "path")
        .agg(
            expr(
                f"max_by(verdict, struct(verdict NOT IN {VERDICTS}, verdict)) AS verdict"
            )
        )
        .withColumns(
            {"rule": concat("host", "path"), "digest": _hash_host_path("host", "path")}
        )
        .withColumn("prefix", substring("digest", 1, PREFIX_BYTES))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))


def _explode_host_suffixes(urls: DataFrame, max_labels: int) -> DataFrame:
    """Explode the original and normalised URLs into host suffixes of up to ``max_labels`` labels."""
    original_url = "struct(host, path)"
    normalised_host = r"regexp_replace(substring_index(host, '@', -1), '(?<![.])[.]*+(:[0-9]*+)?$', '')"
    normalised_url = (
        f"struct({normalised_host} AS host, if(path = '', '/', path) AS path)"
    )
    label_counts = f"sequence(1, least(size(split(form.host, '[.]')), {max_labels}))"
    return (
        urls.selectExpr(
            "page_id",
            f"posexplode(array_distinct(array({original_url}, {normalised_url}))) AS (number, form)",
        )
        .selectExpr("*", f"explode({label_counts}) AS labels")
        .selectExpr(
            "page_id",
            "number = 0 AS as_written",
            "substring_index(form.host, '.', -labels) AS host_suffix",
            "form.path",
        )
    )


def _with_path_prefixes(suffixes: DataFrame, path_lengths: str) -> DataFrame:
    """Pair each host suffix with its path prefixes of the given lengths and add the hash prefix."""
    return (
        suffixes.selectExpr("*", f"explode(array({path_lengths})) AS chars")
        .filter("chars <= length(path)")
        .selectExpr(
            "page_id", "as_written", "host_suffix", "left(path, chars) AS path_prefix"
        )
        .withColumn(
            "prefix",
            substring(_hash_host_path("host_suffix", "path_prefix"), 1, PREFIX_BYTES),
        )
    )
