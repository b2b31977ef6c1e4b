"""PII detection using fixed regexes and context patterns bootstrapped from their matches.

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. The surrounding
words are context patterns, which form a bipartite graph with identifier-like values. A pattern is
trusted when most of its values are labelled with the same PII type. That label propagates to its
other values, which provide evidence for further patterns in the next pass (Agichtein and Gravano,
"Snowball", DL 2000).

Everything runs in Spark expressions. Values are stored only as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_element_at,
    xxhash64,
)

from staylens.llm.corpus import prepare_lookup_table, select_doc_texts
from staylens.llm.spans import find_matches, build_regex_scan
from staylens.operators.rows import with_column_evaluated_once
from staylens.workspace import store_with_metrics, stored

# Seed regexes. The lookbehinds and possessive quantifiers do not affect what matches; they keep
# matching linear-time and avoid stack overflows on very long runs of letters or digits.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_TYPES = tuple(SEED_PATTERNS)

# Matches a token containing a digit or an at sign, plus any trailing digit groups.
IDENTIFIER_PATTERN = (
    r"(?<![\w.%+@/-])\(?[A-Za-z._%+/-]*+[0-9@]\w*+"
    r"(?:[.%+@/-]++\w++|(?<=[0-9])\)?[ -]?\(?[0-9]\w*+)*+"
)
MIN_IDENTIFIER_CHARS = 6


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern confidence threshold and maximum number of bootstrapping passes.

    A pattern's confidence is the Wilson lower bound, at ``z`` standard errors, on the proportion of
    its distinct values that have the same PII type. Learned values are weighted by their own
    confidence, so confidence decays with distance from the seeds.
    """

    min_confidence: float = 0.6
    z: float = 2.58
    passes: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return PII findings: ``doc_id``, ``kind``, ``start``, ``end``, ``seed``, ``confidence``.

    Seeds are the leftmost non-overlapping matches of each regex that pass validation. They have
    confidence 1, and seeds of different types may overlap. Learned findings never overlap a seed,
    and cover every mention of a learned value regardless of context.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate texts are
    each reported but count only once for bootstrapping. If types tie for a value, the
    alphabetically last is used.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    mentions = stored(_extract_mentions(select_doc_texts(docs)), "mentions")
    seeds = mentions.filter("seed").selectExpr("*", "1D AS confidence")
    known_values = _learn_values(mentions, seeds, config)
    learned_findings = (
        mentions.filter("NOT seed").drop("kind").join(known_values, "instance")
    )
    return seeds.unionByName(learned_findings).select(
        "doc_id", "kind", "start", "end", "seed", "confidence"
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and other identifier-like values, with their value and context hashes."""
    has_digit = col("has_digit")
    has_at = col("text").contains("@")
    prefilters = {
        "email": has_at,
        "ip": has_digit,
        "card": has_digit,
        "phone": has_digit & col("text").contains("+"),
    }
    scans = [
        build_regex_scan(pii_type, SEED_PATTERNS[pii_type], prefilters[pii_type])
        for pii_type in PII_TYPES
    ]
    scans.append(build_regex_scan("other", IDENTIFIER_PATTERN, has_digit | has_at))
    flagged_texts = with_column_evaluated_once(
        texts, "has_digit", col("text").rlike("[0-9]")
    )
    matches = find_matches(flagged_texts, "doc_id", scans).filter(_is_valid_seed())
    running_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    forward_window = f"(PARTITION BY doc_id ORDER BY start, seed DESC {running_frame})"
    backward_window = f"(PARTITION BY doc_id ORDER BY start DESC {running_frame})"
    return (
        matches.selectExpr("*", "kind <> 'other' AS seed")
        .selectExpr(
            "*",
            f"max(if(seed, end, NULL)) OVER {forward_window} > start AS in_seed",
            f"min(if(seed, start, NULL)) OVER {backward_window} < end AS holds_seed",
        )
        .filter("seed OR (in_seed OR holds_seed) IS NOT TRUE")
        .withColumns({"instance": xxhash64("value"), "patterns": _context_patterns()})
        .select("doc_id", "kind", "start", "end", "seed", "instance", "patterns")
    )


def _is_valid_seed() -> Column:
    digits = "regexp_replace(value, '[^0-9]', '')"
    doubled_digit = "int(d) * 2 - if(d > '4', 9, 0)"
    luhn_terms = f"transform(split(reverse({digits}), ''), (d, i) -> if(i % 2 = 0, int(d), {doubled_digit}))"
    return expr(f"""CASE kind
            WHEN 'email' THEN true
            WHEN 'ip' THEN forall(split(value, '[.]'), part -> double(part) <= 255)
            WHEN 'card' THEN length({digits}) BETWEEN 16 AND 19
                AND aggregate({luhn_terms}, 0, (total, term) -> total + term) % 10 = 0
            WHEN 'phone' THEN length({digits}) BETWEEN 8 AND 15
            ELSE length(value) >= {MIN_IDENTIFIER_CHARS}
        END""")


def _context_patterns() -> Column:
    """Hash a match's contexts: one word before, two before, two after, and one on each side."""
    left_words, right_words = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    word_at = {
        offset: try_element_at(left_words if offset < 0 else right_words, lit(offset))
        for offset in (-2, -1, 1, 2)
    }
    space, placeholder = lit(" "), lit(" _ ")
    patterns = array(
        concat(word_at[-1], placeholder),
        concat(word_at[-2], space, word_at[-1], placeholder),
        concat(placeholder, word_at[1], space, word_at[2]),
        concat(word_at[-1], placeholder, word_at[1]),
    )
    return transform(array_compact(patterns), lambda pattern: xxhash64(pattern))


def _learn_values(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of every seed or learned ``instance``."""
    edges = mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    edges = stored(edges, "contexts")
    known_values = stored(_select_best_label(seeds), "known-values")
    for _ in range(config.passes):
        trusted_patterns = prepare_lookup_table(
            _select_trusted_patterns(edges, known_values, config), "trusted-patterns"
        )
        candidates = edges.join(trusted_patterns, "pattern")
        new_values = _select_best_label(candidates).join(
            known_values, "instance", "left_anti"
        )
        new_values, metrics = store_with_metrics(
            new_values, "known-values", values="count(*)"
        )
        if not metrics["values"]:
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def _select_trusted_patterns(
    edges: DataFrame, known_values: DataFrame, config: BootstrapConfig
) -> DataFrame:
    hits_by_type = ", ".join(
        f"struct(sum(if(kind = '{pii_type}', confidence, 0)) AS hits, '{pii_type}' AS kind)"
        for pii_type in PII_TYPES
    )
    z = config.z
    margin = f"{z} * sqrt(hits * (1 - hits / n) + {z * z / 4})"
    wilson_lower_bound = f"(hits + {z * z / 2} - {margin}) / (n + {z * z})"
    return (
        edges.join(known_values, "instance", "left")
        .groupBy("pattern")
        .agg(expr("count(*) AS n"), expr(f"greatest({hits_by_type}) AS best"))
        .select("pattern", "n", "best.*")
        .selectExpr("pattern", "kind", f"round({wilson_lower_bound}, 9) AS confidence")
        .filter(col("confidence") >= config.min_confidence)
    )


def _select_best_label(candidates: DataFrame) -> DataFrame:
    best_label = expr("max(struct(confidence, kind)) AS best")
    return candidates.groupBy("instance").agg(best_label).select("instance", "best.*")
