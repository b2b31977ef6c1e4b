"""Detect license notices with a paragraph classifier and confirm them against templates.

A logistic regression on word unigrams and bigrams classifies each paragraph as a known license
family, an unknown license, or prose. It is trained on noise-augmented templates combined with
corpus paragraphs. Held-out examples are used to calibrate probabilities and to set the confidence
threshold below which a notice is labeled unknown. A prediction is confirmed if the paragraph also
contains most of the bigrams of a template from the predicted family.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, pmod, size, split

from staylens.llm.corpus import bounded_sample, select_doc_texts
from staylens.llm.license_templates import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    OTHER_NOTICES,
    TEMPLATES,
)
from staylens.llm.logistic import fit_logistic, log_loss, softmax
from staylens.llm.workers import (
    split_batches_by_text_size,
    from_raw_bytes,
    is_run_start,
    raw_bytes,
    distribute_library,
)

PROSE, UNKNOWN = "none", "unknown"
BATCH_BYTES = 1 << 20
EXAMPLES_PER_CLASS = 200
MAX_EXAMPLE_CHARS = 4_000
MIN_TEMPLATE_SHARE = 0.7
DOUBTFUL_SHARE = 0.02

# A newline after sentence-ending punctuation or before a blank line. Others are just line wraps.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
_WORD_TRANSLATION_TABLE = bytes(
    c if chr(c).isalnum() or c > 127 else 32 for c in range(256)
).lower()
_NOTICE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "template_share": pa.float64(),
    }
)


class NgramVectorizer:
    """Binary unigram and bigram vectorizer with a vocabulary built from ``texts``."""

    def __init__(self, texts: Sequence[str]):
        self._words = pc.unique(pc.list_flatten(_split_words(texts)))
        self._codes = np.unique(self._encode(texts)[1])

    def __len__(self) -> int:
        return len(self._codes)

    def sparse(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (paragraph, n-gram) coordinates as two arrays, in row-major order."""
        rows, codes = self._encode(paragraphs)
        ngram_ids = np.searchsorted(self._codes, codes)
        flat_indices = np.sort(
            (rows * len(self) + ngram_ids)[
                self._codes.take(ngram_ids, mode="clip") == codes
            ]
        )
        return np.divmod(flat_indices[is_run_start(flat_indices)], len(self))

    def dense(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return a binary feature matrix with a row per paragraph and a column per n-gram."""
        matrix = np.zeros((len(paragraphs), len(self)), np.float32)
        matrix[self.sparse(paragraphs)] = 1
        return matrix

    def _encode(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        words = _split_words(paragraphs)
        word_ids = (
            pc.index_in(pc.list_flatten(words), self._words).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        rows = pc.list_parent_indices(words).to_numpy()[positions]
        word_ids = word_ids[positions]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigram_codes = (word_ids[bigram_starts] + 1) * np.int64(
            len(self._words)
        ) + word_ids[bigram_starts + 1]
        return np.append(rows, rows[bigram_starts]), np.append(word_ids, bigram_codes)


def _split_words(paragraphs: Sequence[str]) -> pa.ListArray:
    data, offsets = raw_bytes(pa.array(paragraphs, pa.large_string()))
    normalized = from_raw_bytes(
        data.tobytes().translate(_WORD_TRANSLATION_TABLE), offsets
    ).view(pa.large_string())
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))


class LicenseClassifier:
    """Classifier trained on per-family ``templates`` and a sample of ordinary ``paragraphs``."""

    def __init__(
        self,
        paragraphs: Sequence[str] = (),
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
    ):
        template_texts = list(chain(*templates.values()))
        self.classes = np.array([PROSE, UNKNOWN, *templates])
        self._grams = NgramVectorizer(
            [
                *template_texts,
                *NOTICE_PREFIXES,
                *NOTICE_SUFFIXES,
                *OTHER_NOTICES,
                *HARD_NEGATIVES,
            ]
        )
        self._templates = {
            family: list(map(_extract_bigrams, family_texts))
            for family, family_texts in templates.items()
        }
        prose = [
            paragraph
            for paragraph in paragraphs
            if self._best_share(paragraph, chain(*self._templates.values())) < 0.5
        ]
        texts, labels = zip(
            *_generate_training_examples([OTHER_NOTICES, *templates.values()], prose)
        )
        features = np.c_[np.ones(len(texts), np.float32), self._grams.dense(texts)]
        labels = np.array(labels)
        is_holdout = np.arange(len(texts)) % 5 == 0
        weights = fit_logistic(features[~is_holdout], labels[~is_holdout], penalty=1e-4)
        self._calibrate(weights, features[is_holdout], labels[is_holdout])

    def predict(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and its probability for each paragraph.

        For ``unknown``, this is the probability that the paragraph is any kind of notice.
        """
        rows, ngram_ids = self._grams.sparse(paragraphs)
        logits = np.tile(self._bias, (len(paragraphs), 1))
        starts = np.flatnonzero(is_run_start(rows))
        logits[rows[starts]] += np.add.reduceat(
            self._weights.take(ngram_ids, axis=1), starts, axis=1
        ).T
        probabilities = softmax(logits)
        top_class = probabilities.argmax(1)
        confidence = probabilities.max(1)
        prose_probability = probabilities[:, 0]
        is_unknown = (prose_probability < 0.5) & (
            (top_class <= 1) | (confidence < self._least_confidence)
        )
        return self.classes[np.where(is_unknown, 1, top_class)], np.where(
            is_unknown, 1 - prose_probability, confidence
        )

    def template_share(self, paragraph: str, family: str) -> float:
        """Return the highest fraction of any ``family`` template's bigrams in the paragraph."""
        return self._best_share(paragraph, self._templates.get(family, ()))

    def _calibrate(
        self, weights: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> None:
        """Fit temperature scaling and the notice confidence threshold on held-out examples."""
        logits = features @ weights
        scale = min(
            np.geomspace(0.25, 4, 33),
            key=lambda s: log_loss(softmax(s * logits), labels),
        )
        confidence = softmax(scale * logits).max(axis=1)[labels > 1]
        self._least_confidence = np.quantile(confidence, DOUBTFUL_SHARE)
        self._bias = scale * weights[0]
        self._weights = np.ascontiguousarray(scale * weights[1:].T, np.float32)

    @staticmethod
    def _best_share(paragraph: str, templates: Iterable[set]) -> float:
        bigrams = _extract_bigrams(paragraph)
        return max(
            (len(bigrams & template) / len(template) for template in templates),
            default=0.0,
        )


def _extract_bigrams(text: str) -> set[tuple[bytes, bytes]]:
    words = text.encode().translate(_WORD_TRANSLATION_TABLE).split()
    return set(zip(words, words[1:]))


def _generate_training_examples(
    templates_by_class: Sequence[Sequence[str]], prose: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Yield ``(text, label)`` training examples.

    Class 0 is prose and notice fragments. Classes 1 and up are notices with randomly masked words.
    """
    rng = random.Random(0)
    prose = [*prose, *HARD_NEGATIVES * 20]
    prose_words = [
        word for paragraph in rng.choices(prose, k=200) for word in paragraph.split()
    ]
    notice_words = " ".join(chain(*templates_by_class)).split()

    def maybe_prepend_prose(text: str) -> str:
        return " ".join([rng.choice(prose), text]) if rng.random() < 0.5 else text

    def sample_fragment() -> str:
        """Sample one notice word, or two consecutive words that are not a notice on their own."""
        start = rng.randrange(len(notice_words))
        fragment = " ".join(notice_words[start : start + rng.randint(1, 2)])
        return (
            notice_words[start]
            if re.search("(?i)ed under| licen[sc]e", fragment)
            else fragment
        )

    def augment_template(template: str) -> str:
        for prefix in NOTICE_PREFIXES:
            if template.startswith(prefix):
                license_name = template.removeprefix(prefix)
                return f"{rng.choice(NOTICE_PREFIXES)}{license_name} {rng.choice(NOTICE_SUFFIXES)}"
        words = template.split()
        trim_start, trim_end = (rng.randint(0, len(words) // 6) for _ in range(2))
        return " ".join(words[trim_start : len(words) - trim_end])

    yield from ((paragraph, 0) for paragraph in prose)
    for _ in range(10 * EXAMPLES_PER_CLASS):
        yield maybe_prepend_prose(
            " x ".join(sample_fragment() for _ in range(rng.randint(0, 3)))
        ), 0
    for label, templates in enumerate(templates_by_class, start=1):
        for notice in map(
            augment_template, rng.choices(templates, k=EXAMPLES_PER_CLASS)
        ):
            words = notice.replace(
                "{}", " ".join(["x", *rng.choices(prose_words)])
            ).split()
            mask_rate = rng.choice([0, 0.1]) if len(words) > 5 else 0
            yield maybe_prepend_prose(
                " ".join("x" if rng.random() < mask_rate else w for w in words)
            ), label


def train_on_corpus(docs: DataFrame, sample_rows: int = 2_000) -> LicenseClassifier:
    """Train a classifier using one paragraph from each of at most ``sample_rows`` documents."""
    paragraphs = split("text", PARAGRAPH_BREAK)
    sampled_paragraph = paragraphs[pmod(F.hash("doc_id"), size(paragraphs))]
    sample = bounded_sample(
        docs.select("doc_id", sampled_paragraph.alias("text")), "doc_id", sample_rows
    )
    short_paragraphs = sample.filter(length("text") <= MAX_EXAMPLE_CHARS)
    return LicenseClassifier(sorted(row.text for row in short_paragraphs.collect()))


def find_notices(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Classify every paragraph of every document and return one row per license notice.

    The columns are ``doc_id``, ``start`` and ``end`` (in code points), ``family``, ``probability``,
    ``template_share`` and ``confirmed``. Null and empty texts have no notices.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    distribute_library(docs.sparkSession)
    base_schema = "doc_id long, start long, end long, family string, probability double"
    notices = select_doc_texts(docs).mapInArrow(
        partial(_classify_batches, classifier), f"{base_schema}, template_share double"
    )
    return notices.withColumn("confirmed", col("template_share") >= MIN_TEMPLATE_SHARE)


def detect_document_licenses(
    docs: DataFrame, classifier: LicenseClassifier
) -> DataFrame:
    """Aggregate license notices to one row per document.

    The columns are ``doc_id``, ``license``, ``families``, ``n_notices`` and ``probability``.
    ``families`` lists the families with a confirmed notice. ``license`` is the most probable of
    them, with ties broken by the name that sorts last. It is ``unknown`` if no notice is
    confirmed, and ``none`` if the document has no notices.
    """
    best_notice_expr = (
        "max(struct(confirmed, probability, family)) FILTER (WHERE family IS NOT NULL)"
    )
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(find_notices(docs, classifier), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            expr(f"{best_notice_expr} AS best"),
            expr(
                "sort_array(collect_set(family) FILTER (WHERE confirmed)) AS families"
            ),
            expr("count(family) AS n_notices"),
        )
        .selectExpr(
            "doc_id",
            f"if(best IS NULL, '{PROSE}', if(best.confirmed, best.family, '{UNKNOWN}')) AS license",
            "families",
            "n_notices",
            "best.probability",
        )
    )


def _classify_batches(
    classifier: LicenseClassifier, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    split_paragraphs = re.compile(PARAGRAPH_BREAK).split
    for batch in split_batches_by_text_size(batches, BATCH_BYTES):
        paragraphs_by_doc = list(map(split_paragraphs, batch["text"].to_pylist()))
        paragraphs = list(chain(*paragraphs_by_doc))
        families, probabilities = classifier.predict(paragraphs)
        notice_indices = np.flatnonzero(families != PROSE)
        doc_starts = np.array([0, *accumulate(map(len, paragraphs_by_doc))])
        doc_indices = np.searchsorted(doc_starts, notice_indices, "right") - 1
        lengths = np.fromiter(map(len, paragraphs), np.int64)
        offsets = np.cumsum(lengths + 1) - lengths - 1
        starts = offsets[notice_indices] - offsets[doc_starts[doc_indices]]
        template_shares = [
            classifier.template_share(paragraphs[i], families[i])
            for i in notice_indices
        ]
        span_columns = [
            batch["doc_id"].to_numpy()[doc_indices],
            starts,
            starts + lengths[notice_indices],
        ]
        yield pa.record_batch(
            [
                *span_columns,
                families[notice_indices],
                probabilities[notice_indices],
                template_shares,
            ],
            _NOTICE_SCHEMA,
        )
