"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

LONG, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": LONG, "url": TEXT},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "quality": pa.int32()},
}
# Column names the operators use internally. Added to every test table to catch name collisions.
CONFLICTING_NAMES = """
    anchor before blob block chosen count digest doc end found given host id kept kind length n
    n_hit path place rules spans start value words
""".split()
BLANK_TEXTS = [None, "", " \n\t "]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls and adding the conflicting columns."""
    schema = pa.schema(SCHEMAS[name] | dict.fromkeys(CONFLICTING_NAMES, TEXT))
    extras = dict.fromkeys(CONFLICTING_NAMES, "extra")
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) | extras for row in rows], schema
    )


def with_edge_case_ids(values: list) -> list[tuple]:
    """Assign ids from 0, then append a duplicate of the last row and a row with a null id."""
    rows = list(enumerate(values))
    return rows + [rows[-1], (None, values[-1])] if values else []


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build documents with ids from 0, plus duplicate and null-id rows that must be ignored."""
    return spark.createDataFrame(table("documents", with_edge_case_ids(texts)))


def write_corpus_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all corpus tables as Parquet; unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def load_sample_texts(data_dir: str, name: str = "documents") -> dict[int, str]:
    """Load a sample table as a mapping from id to text."""
    sample_table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return dict(
        zip(sample_table.column(0).to_pylist(), sample_table["text"].to_pylist())
    )


def generate_prose(seed: object, num_words: int) -> str:
    """Generate deterministic synthetic text of ``num_words`` words."""
    rng = random.Random(str(seed))
    syllables = "an be ko lu mi né or pa ri su ta ün".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with placeholder tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(30)}"
    return " ".join(words)


def hex_digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def components(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst, *_ in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return {node: find_root(node) for node in parents}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def find_all_similar_pairs(
    sets: Mapping[int, set], threshold_percent: int = 75
) -> list[tuple]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    pairs = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in pairs if 100 * pair[2] >= threshold_percent * pair[3]]


def remove_repeated_spans(
    texts: Mapping[int, str | None], size: int
) -> dict[int, tuple]:
    """Return each text's original byte length, removed spans and remaining bytes."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    starts = {key: range(len(data) - size + 1) for key, data in encoded.items()}
    counts = Counter(
        hash(data[i : i + size]) for key, data in encoded.items() for i in starts[key]
    )
    result = {}
    for key, data in encoded.items():
        duplicate_mask = np.zeros(len(data), bool)
        for i in starts[key]:
            if counts[hash(data[i : i + size])] > 1:
                duplicate_mask[i : i + size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result[key] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            remaining_bytes,
        )
    return result


def count_shared_ngrams(texts: Mapping[int, str | None], size: int) -> dict[int, int]:
    """Count each text's occurrences of word n-grams that also appear in another text."""
    ngram_hashes = {}
    for key, text in texts.items():
        words = tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        ngram_hashes[key] = [
            hash(words[i : i + size]) for i in range(len(words) - size + 1)
        ]
    doc_freq = Counter(
        ngram for hashes in ngram_hashes.values() for ngram in set(hashes)
    )
    return {
        key: sum(doc_freq[ngram] > 1 for ngram in hashes)
        for key, hashes in ngram_hashes.items()
    }
