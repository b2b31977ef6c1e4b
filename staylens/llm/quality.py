"""Empirical Bayes document quality scoring from text features and site-level priors.

A classifier maps each text to *evidence*, a log likelihood ratio for "good". This updates a prior,
the proportion of good documents under the same path. The path rate is shrunk towards the host rate,
and the host rate towards the corpus rate, as in a beta-binomial model. Shrinkage strength is
estimated at each level from the between-group variance, so a site with few documents stays near the
corpus rate, and an uninformative level has no effect.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log

from staylens.functions.sql_text import ColumnOrName, double
from staylens.llm.corpus import bounded_sample, deduplicate_by_key, text_or_empty
from staylens.llm.logistic import fit_logistic
from staylens.llm.workers import (
    as_lists,
    as_matrix,
    split_batches_by_text_size,
    distribute_library,
)
from staylens.operators.joins import join_null_safe
from staylens.workspace import store_with_metrics, stored

BATCH_BYTES = 4 << 20
WORDS_PER_WINDOW = 100

# Byte classes whose frequencies are features: uppercase letters, digits, punctuation, exclamation
# and question marks, newlines, symbols and markup.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\n",
    b"#$%&*+=@^_~",
    b"<>[\\]`{|}",
)


@dataclass(frozen=True)
class QualityModelConfig:
    """The classifier is fitted on at most ``sample_rows`` labelled documents, with a ridge
    ``penalty``. Other steps use all documents. Those scoring at least ``threshold`` are kept.
    """

    sample_rows: int = 50_000
    penalty: float = 1e-4
    threshold: float = 0.5


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    config: QualityModelConfig = QualityModelConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``evidence``, both priors, ``quality`` and ``kept`` for each document.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1; other values are ignored, and conflicting
    labels resolve to 0. Labels are only used to train the classifier. If either class is missing,
    the evidence is zero and every document scores 0.5. The threshold is inclusive.

    ``host_prior`` and ``path_prior`` are leave-one-out estimates, to avoid double-counting the
    document's own text. A null host or path forms its own group. Null text is treated as empty,
    and long texts are not truncated.

    Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest text.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    distribute_library(docs.sparkSession)
    input_docs = docs.select("doc_id", host, path, text_or_empty())
    input_docs = input_docs.toDF("doc_id", "host", "path", "text")
    input_docs = input_docs.selectExpr(
        "bigint(doc_id)", "string(host)", "string(path)", "text"
    )
    input_docs = deduplicate_by_key(input_docs, "doc_id", "text", "host", "path")
    schema = "doc_id long, host string, path string, features array<float>"
    doc_features = stored(
        input_docs.mapInArrow(_extract_text_features, schema), "text-features"
    )
    evidence, label_log_odds = _fit_classifier(doc_features, labels, config)
    probability = _sigmoid(evidence + label_log_odds)
    scored_docs = doc_features.withColumns(
        {"evidence": evidence, "belief": probability}
    )
    prior = least(greatest("path_prior", lit(1e-9)), lit(1 - 1e-9))
    quality = F.round(_sigmoid(col("evidence") + log(prior / (1 - prior))), 9)
    return _with_priors(scored_docs).select(
        "doc_id",
        "evidence",
        "host_prior",
        "path_prior",
        quality.alias("quality"),
        (quality >= config.threshold).alias("kept"),
    )


def _extract_text_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract features that apply to any language with whitespace-delimited words."""
    class_mask = np.array(
        [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)],
        np.float64,
    )
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        features = []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            counts = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ class_mask
            )
            features.append([*counts / (len(text) + 50), *_extract_word_features(text)])
        features = as_lists(np.array(features, np.float32))
        yield batch.drop_columns("text").append_column("features", features)


def _extract_word_features(text: bytes) -> tuple[float, ...]:
    """Return log word count, log mean word length, short-word ratio and local repetition ratio."""
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    windows = (
        words[i : i + WORDS_PER_WINDOW] for i in range(0, len(words), WORDS_PER_WINDOW)
    )
    num_repeated = len(words) - sum(map(len, map(set, windows)))
    return (
        np.log1p(len(words)),
        np.log((lengths.sum() + 25) / (len(words) + 5)),
        (np.count_nonzero((lengths > 1) & (lengths < 5)) + 2) / (len(words) + 5),
        num_repeated / (len(words) + 5),
    )


def _fit_classifier(
    doc_features: DataFrame, labels: DataFrame, config: QualityModelConfig
) -> tuple[Column, float]:
    """Fit a logistic model; return its evidence column and the log odds of a positive label."""
    binary_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(min(quality)) good"))
    )
    labelled_docs = stored(
        doc_features.select("doc_id", "features").join(binary_labels, "doc_id"),
        "labelled",
    )
    sample = bounded_sample(labelled_docs, "doc_id", config.sample_rows).toArrow()
    targets = sample["good"].to_numpy()
    if len(set(targets)) < 2:
        return lit(0.0), 0.0
    features = as_matrix(sample["features"]).astype(np.float64)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    design_matrix = np.c_[np.ones(len(features)), (features - mean) / std]
    intercept, *coefs = np.diff(
        fit_logistic(design_matrix, targets, config.penalty)
    ).ravel()
    coefs, log_odds = coefs / std, float(np.log(targets.mean() / (1 - targets.mean())))
    terms = (f"{double(coef)} * features[{i}]" for i, coef in enumerate(coefs))
    return (
        expr(" + ".join([double(intercept - coefs @ mean - log_odds), *terms])),
        log_odds,
    )


def _with_priors(scored_docs: DataFrame) -> DataFrame:
    """Add posterior host and path rates of good documents, using ``belief`` as a soft label."""
    path_stats, metrics = store_with_metrics(
        scored_docs.groupBy("host", "path").agg(
            expr("count(*) AS n"), expr("sum(belief) AS good")
        ),
        "path-quality",
        share="(coalesce(sum(good), 0) + 1) / (coalesce(sum(n), 0) + 2)",
    )
    corpus_prior = double(metrics["share"])
    host_stats = path_stats.groupBy("host").agg(
        expr("sum(n) AS n"), expr("sum(good) AS good")
    )
    host_stats = stored(host_stats, "host-quality")
    host_weight = _prior_weight_sql(host_stats, corpus_prior)

    def host_prior_sql(excluded_good: str, excluded_count: str) -> str:
        smoothed_good = f"host_good - {excluded_good} + {host_weight} * {corpus_prior}"
        return f"(({smoothed_good}) / (host_n - {excluded_count} + {host_weight}))"

    site_stats = join_null_safe(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), ["host"]
    )
    site_stats = stored(site_stats, "sites")
    path_weight = _prior_weight_sql(
        site_stats.filter("n < host_n"), host_prior_sql("good", "n")
    )
    path_prior_sql = (
        f"(good - belief + {path_weight} * host_prior) / (n - 1 + {path_weight})"
    )
    return (
        join_null_safe(scored_docs, site_stats, ["host", "path"])
        .selectExpr("*", f"{host_prior_sql('belief', '1')} AS host_prior")
        .selectExpr("*", f"{path_prior_sql} AS path_prior")
    )


def _prior_weight_sql(group_stats: DataFrame, prior_mean: str) -> str:
    """Estimate the pseudo-count for ``prior_mean`` by the method of moments, as a SQL literal.

    A group's squared z-score has expectation 1 + (n - 1) * c, where c is the intraclass
    correlation, and the weight of a beta prior is 1 / c - 1.
    """
    z_squared = (
        f"pow(good - n * {prior_mean}, 2) / (n * {prior_mean} * (1 - {prior_mean}))"
    )
    correlation = group_stats.selectExpr(
        f"try_divide(sum({z_squared} - 1), sum(n - 1))"
    ).first()[0]
    return double(1 / np.clip(correlation or 0, 1e-6, 0.5) - 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
