"""Feature hashing into term vectors of bounded size, without dropping rare terms."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, SQLTransformer

NUM_HASH_BUCKETS = 1 << 20


def build_hashing_pipeline(input_col: str, output_col: str) -> Pipeline:
    """Build a pipeline that encodes an array of terms as a binary vector of hash buckets.

    The few terms that collide share a weight. Only buckets seen during fitting get a vector index,
    which keeps models with few terms small. The vocabulary can hold all buckets, so it is never
    truncated.
    """
    buckets = f"transform({input_col}, term -> string(pmod(xxhash64(term), {NUM_HASH_BUCKETS}))) AS {input_col}"
    hasher = SQLTransformer(
        statement=f"SELECT * EXCEPT ({input_col}), {buckets} FROM __THIS__"
    )
    vectorizer = CountVectorizer(
        inputCol=input_col,
        outputCol=output_col,
        vocabSize=NUM_HASH_BUCKETS,
        binary=True,
    )
    return Pipeline(stages=[hasher, vectorizer])
