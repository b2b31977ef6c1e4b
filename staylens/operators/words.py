"""Match tokens against a word lookup table and evaluate SQL expressions over the matches."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit, monotonically_increasing_id

from staylens.operators.joins import HotKeys
from staylens.operators.rows import with_column_evaluated_once
from staylens.workspace import checkpoint

MAX_INLINE_WORDS = 20_000


class WordLookupTable:
    """Lookup table mapping each word to one value, such as a sentiment weight or a topic.

    A table of up to ``max_inline_words`` words is inlined in the query plan, so matching needs
    no shuffle. A larger table is joined instead.
    """

    def __init__(
        self,
        table: DataFrame,
        word: str,
        value: str,
        max_inline_words: int = MAX_INLINE_WORDS,
    ):
        self._table = table.selectExpr(f"{word} AS word", f"{value} AS value")
        entries = self._table.selectExpr("*", "hash(word) AS hash").take(
            max_inline_words + 1
        )
        self._buckets = None
        if len(entries) <= max_inline_words:
            # Spark map lookups are linear scans, so hash the words into many small buckets.
            self._buckets = [{} for _ in range(2 << len(entries).bit_length())]
            for entry in entries:
                bucket = self._buckets[entry.hash % len(self._buckets)]
                bucket[entry.word] = entry.asDict(recursive=True)["value"]

    def evaluate(
        self, df: DataFrame, output_col: str, tokens: Column, formula: str
    ) -> DataFrame:
        """Add ``output_col`` by evaluating a SQL formula over the ``tokens`` and ``hits`` arrays.

        ``hits`` holds the zero-based ``position`` and the ``value`` of each matched token, in
        token order. It is null when ``tokens`` is null.
        """
        df = df.withColumn("_tokens", tokens)
        df, hits_sql = (
            self._hits_inline(df) if self._buckets else self._hits_by_join(df)
        )
        # Bind both arrays as lambda arguments so they are built once and never copied into a row.
        bound_formula = f"transform(array({hits_sql}), hits -> {formula})[0]"
        df = df.withColumn(
            "_value", expr(f"transform(array(_tokens), tokens -> {bound_formula})[0]")
        )
        return with_column_evaluated_once(df, output_col, expr("_value")).drop(
            "_tokens", "_words", "_value"
        )

    def _hits_inline(self, df: DataFrame) -> tuple[DataFrame, str]:
        value_type = self._table.schema["value"].dataType.simpleString()
        bucket_maps = from_json(
            lit(json.dumps(self._buckets)), f"array<map<string, {value_type}>>"
        )
        lookup_sql = (
            f"get(_words, hash({{0}}) & {len(self._buckets) - 1})[{{0}}]".format
        )
        positions_sql = (
            f"transform(tokens, (token, i) -> if({lookup_sql('token')} IS NULL, -1, i))"
        )
        hit_sql = f"named_struct('position', i, 'value', {lookup_sql('tokens[i]')})"
        return (
            df.withColumn("_words", bucket_maps),
            f"transform(array_remove({positions_sql}, -1), i -> {hit_sql})",
        )

    def _hits_by_join(self, df: DataFrame) -> tuple[DataFrame, str]:
        texts = checkpoint(df.withColumn("_text", monotonically_increasing_id()))
        words = texts.selectExpr("_text", "posexplode(_tokens) AS (position, word)")
        matches = (
            HotKeys.find(words, ["word"])
            .join(words, self._table)
            .groupBy("_text")
            .agg(expr("sort_array(collect_list(struct(position, value))) AS _words"))
        )
        hits_sql = "CASE WHEN tokens IS NOT NULL THEN coalesce(_words, array()) END"
        return texts.join(matches, "_text", "left").drop("_text"), hits_sql
