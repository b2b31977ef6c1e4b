"""Sentiment scoring that adjusts each opinion word for its context.

The rules follow the usual design of lexicon-based analysers (Taboada et al., Computational
Linguistics 37(2), 2011): degree modifiers scale polarity, negation flips and dampens it, and
emphasis amplifies it. Sentence boundaries are computed once and all other rules use a fixed token
window, so the cost is linear in the length of the text.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, regexp_extract_all, replace

from staylens.functions.sql_text import sql_string_list
from staylens.functions.text import is_negator
from staylens.operators.sentiment import Lexicon, sentiment_label

# Degree modifiers, keyed by the multiplier they apply to the following opinion word.
DEGREE_MODIFIERS = {
    1.5: (
        "absolutely",
        "exceptionally",
        "extremely",
        "incredibly",
        "totally",
        "utterly",
    ),
    1.3: ("highly", "really", "so", "super", "too", "truly", "very"),
    0.9: ("fairly", "pretty", "quite", "rather"),
    0.5: ("bit", "little", "mildly", "slightly", "somewhat"),
}

# Lowercase emoticons and emoji, keyed by polarity.
EMOTICONS = {
    0.8: (":d", ":-d", "<3", "❤", "😍", "😁"),
    0.5: (":)", ":-)", ";)", ";-)", "😊", "🙂", "😀", "👍"),
    -0.6: (":(", ":-(", "🙁", "😞", "👎"),
    -0.9: (":'(", "😡", "😠", "🤮"),
}

EXTRA_NEGATORS = ("barely", "cannot", "hardly", "neither", "nor", "nothing", "without")
SENTENCE_ENDS = (".", "!", "?", "\n")
CLAUSE_ENDS = (
    *SENTENCE_ENDS,
    ",",
    ";",
    ":",
    "and",
    "but",
    "although",
    "however",
    "though",
    "yet",
)

# Opinion words and negators are ignored when they start one of these phrases.
NEUTRAL_PHRASES = ("kind of", "not only", "not just")

# The window size is measured in tokens.
NEGATION_WINDOW = 4
NEGATION_FACTOR = -0.75
EXCLAMATION_FACTOR = 1.25

_EMOTICON_TOKENS = [
    emoticon for emoticons in EMOTICONS.values() for emoticon in emoticons
]
_TOKEN_PATTERN = "|".join(
    [
        r"\p{L}++(?:'\p{L}++)*+",
        *(
            re.escape(emoticon) + (r"\b" if emoticon[-1].isalnum() else "")
            for emoticon in _EMOTICON_TOKENS
        ),
        r"[.!?,;:\n]",
    ]
)


def score_text_sentiment(df: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add ``polarity`` (-1 to 1), ``sentiment`` and ``opinion_count``; all are null for null text.

    Polarity is the mean score of the text's lexicon words and emoticons. A word's score is scaled
    by up to two preceding degree modifiers, flipped by a nearby preceding negator in the same
    clause, and amplified if its sentence ends in an exclamation mark. Intensifiers have the
    inverse effect under negation: "not very good" is milder than "not good".
    """
    normalised_text = lower(replace(text_col, lit("’"), lit("'")))
    tokens = regexp_extract_all(normalised_text, lit(_TOKEN_PATTERN), 0)
    words_sql = f"filter(hits, hit -> NOT {_starts_neutral_phrase_sql('hit.position')})"
    emoticons_sql = (
        f"filter(tokens, token -> token IN {sql_string_list(_EMOTICON_TOKENS)})"
    )
    scores_sql = (
        f"concat(transform({words_sql}, hit -> {_word_polarity_sql('hit.position', 'hit.value')}), "
        f"transform({emoticons_sql}, face -> {_lookup_sql('face', EMOTICONS, 0)}))"
    )
    scores_sql = (
        f"transform(array({_exclamation_flags_sql()}), exclaimed -> {scores_sql})[0]"
    )
    mean_sql = (
        "aggregate(opinions, 0D, (total, x) -> total + x) / greatest(size(opinions), 1)"
    )
    return (
        lexicon.evaluate(df, "opinions", tokens, scores_sql)
        .selectExpr(
            "* EXCEPT (opinions)",
            f"round({mean_sql}, 9) AS polarity",
            "array_size(opinions) AS opinion_count",
        )
        .withColumn("sentiment", sentiment_label("polarity"))
    )


def _word_polarity_sql(position: str, weight: str) -> str:
    near_factor, far_factor = (
        _lookup_sql(f"get(tokens, {position} - {offset})", DEGREE_MODIFIERS, 1)
        for offset in (1, 2)
    )
    degree_factor = f"if({near_factor} = 1, 1D, {near_factor} * {far_factor})"
    context_factor = f"if({_is_negated_sql(position)}, {NEGATION_FACTOR}D / greatest({degree_factor}, 1), {degree_factor})"
    emphasis_factor = f"if(get(exclaimed, {position}), {EXCLAMATION_FACTOR}D, 1D)"
    return f"greatest(-1D, least(1D, {weight} / 100 * {context_factor} * {emphasis_factor}))"


def _is_negated_sql(position: str) -> str:
    """Build SQL that searches the preceding tokens for a negator, stopping at a clause boundary."""
    cases = []
    for offset in range(1, NEGATION_WINDOW + 1):
        token = f"get(tokens, {position} - {offset})"
        is_negator_sql = (
            f"{is_negator(token)} OR {token} IN {sql_string_list(EXTRA_NEGATORS)}"
        )
        cases.append(
            f"WHEN {token} IN {sql_string_list([*CLAUSE_ENDS, *_EMOTICON_TOKENS])} THEN false"
        )
        cases.append(
            f"WHEN {is_negator_sql} THEN NOT {_starts_neutral_phrase_sql(f'{position} - {offset}')}"
        )
    return f"CASE {' '.join(cases)} ELSE false END"


def _exclamation_flags_sql() -> str:
    """Build SQL that flags tokens whose sentence ends in "!", up to the last sentence boundary."""
    end_positions = f"transform(tokens, (mark, i) -> if(mark IN {sql_string_list(SENTENCE_ENDS)}, i, -1))"
    sentence_flags = (
        "array_repeat(tokens[end] = '!', end - coalesce(get(ends, n - 1), -1))"
    )
    flags_lambda = f"ends -> flatten(transform(ends, (end, n) -> {sentence_flags}))"
    token_flags = (
        f"transform(array(array_remove({end_positions}, -1)), {flags_lambda})[0]"
    )
    return f"if(array_contains(tokens, '!'), {token_flags}, NULL)"


def _starts_neutral_phrase_sql(position: str) -> str:
    bigram = f"concat_ws(' ', get(tokens, {position}), get(tokens, {position} + 1))"
    return f"({bigram} IN {sql_string_list(NEUTRAL_PHRASES)})"


def _lookup_sql(
    token: str, words_by_value: dict[float, tuple[str, ...]], default: float
) -> str:
    cases = (
        f"WHEN {token} IN {sql_string_list(words)} THEN {value}D"
        for value, words in words_by_value.items()
    )
    return f"CASE {' '.join(cases)} ELSE {default}D END"
