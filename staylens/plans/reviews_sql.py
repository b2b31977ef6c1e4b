"""Plain SQL definitions of the reports on review text."""

from staylens.plans.tables_sql import SIGNED_WEIGHT, with_ctes

REVIEW_SENTIMENT = with_ctes(
    "SELECT id, listing_id, polarity, label AS sentiment FROM scored_reviews"
)

TOPIC_SENTIMENT = rf"""
    WITH sentences AS (
        SELECT id, listing_id, generate_subscripts(pieces, 1) AS number,
               regexp_extract_all(lower(unnest(pieces)), '[a-z'']+') AS words
        FROM (SELECT DISTINCT id, listing_id, regexp_split_to_array(comments, '[.!?\n]') AS pieces
              FROM reviews WHERE listing_id IS NOT NULL)),
    tokens AS (
        SELECT *, lag(word) OVER (PARTITION BY id, number ORDER BY place) AS before
        FROM (SELECT id, listing_id, number, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM sentences)),
    scores AS (
        SELECT id, number, sum({SIGNED_WEIGHT}) AS score
        FROM tokens JOIN lexicon USING (word) GROUP BY id, number)
    SELECT listing_id, topic, count(*) AS mention_count,
           count(*) FILTER (score > 0) AS positive_count,
           count(*) FILTER (score < 0) AS negative_count, count(DISTINCT id) AS review_count
    FROM (SELECT DISTINCT id, listing_id, number, topic FROM tokens JOIN topic_terms ON term = word)
    LEFT JOIN scores USING (id, number) GROUP BY listing_id, topic"""

LISTING_SENTIMENT_TREND = with_ctes("""
    WITH months AS (
        SELECT listing_id, date_trunc('month', review_date)::DATE AS review_month,
               count(*) AS review_count, count(*) FILTER (score > 0) AS positive_count
        FROM unique_reviews WHERE listing_id IS NOT NULL AND review_date IS NOT NULL GROUP BY ALL)
    SELECT listing_id, review_month, review_count, positive_count,
           sum(praise) FILTER (age < 12) / sum(written) FILTER (age < 12) AS trailing_rate,
           sum(praise) FILTER (age >= 12) / sum(written) FILTER (age >= 12) AS previous_rate
    FROM (SELECT own.*, past.positive_count AS praise, past.review_count AS written,
                 date_diff('month', past.review_month, own.review_month) AS age
          FROM months AS own JOIN months AS past USING (listing_id))
    WHERE age BETWEEN 0 AND 23 GROUP BY ALL""")

SENTIMENT_LABEL_AGREEMENT = with_ctes("""
    SELECT sentiment AS hand_label, label AS lexicon_label, count(*) AS review_count,
           count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS share_of_hand,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS share_of_lexicon
    FROM unique_reviews JOIN review_labels ON review_id = id
    WHERE comments IS NOT NULL GROUP BY sentiment, label""")

COMPLAINT_PHRASES = with_ctes("""
    SELECT phrase, count(*) AS phrase_count, (sum(count(*)) OVER ())::BIGINT AS total_phrases
    FROM (SELECT before || ' ' || word || ' ' || lead(word) OVER by_place AS phrase,
                 count(weight) OVER (by_place ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS opinions
          FROM review_words LEFT JOIN lexicon USING (word)
          WHERE id IN (SELECT id FROM scored_reviews WHERE score < 0)
          WINDOW by_place AS (PARTITION BY id ORDER BY place))
    WHERE phrase IS NOT NULL AND opinions > 0
    GROUP BY phrase QUALIFY phrase_count >= 0.0015 * total_phrases""")
