"""The pieces of DuckDB SQL that the statements beside the queries have in common."""

WHITESPACE = r"[ \t\n\x0B\f\r]"

TOKENS = f"""CASE WHEN regexp_full_match(reviewText, '{WHITESPACE}+') THEN []
    ELSE regexp_split_to_array(regexp_replace(lower(reviewText), '{WHITESPACE}+$', ''), '{WHITESPACE}') END"""

VOTE_FEATURES = """helpful[1] AS helpful_votes, helpful[2] AS total_votes,
    CASE WHEN helpful[2] = 0 THEN 0 ELSE helpful[1] / helpful[2] END AS helpfulness,
    coalesce(helpful[2] > 10, false) AS voted"""

TEXT_FEATURES = f"""{TOKENS} AS tokens, len({TOKENS}) AS word_count"""

REVIEW_DATE = """CASE WHEN unixReviewTime > 0
    THEN DATE '1970-01-01' + (unixReviewTime // 86400)::INT END AS review_date"""

BUCKET = "CASE WHEN word_count >= 1 THEN least((word_count - 1) // 200, 9) END"

BUCKET_LABEL = """(bucket * 200) || '-'
    || CASE WHEN bucket = 9 THEN 'Inf' ELSE (bucket * 200 + 200)::VARCHAR END"""

SAMPLE_HASH = (
    "('0x' || substr(md5('20000229:' || review_id), 1, 8))::BIGINT / 4294967296"
)

SUMMARY_METRICS = """count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count,
    count(*) FILTER (voted) AS voted_count,
    count(*) FILTER (voted AND overall > 3) AS positive_count,
    100 * positive_count / nullif(voted_count, 0) AS satisfaction_pct,
    avg(word_count) FILTER (voted) AS avg_word_count"""

RECOMMENDED = """row_number() OVER (ORDER BY review_count DESC, reviewer_count DESC,
    satisfaction_pct DESC NULLS LAST, category) = 1 AS recommended"""

# kept: the archive without repeats. identified: those with both keys. features: the well voted.
ARCHIVE_CTES = f"""kept AS (
    SELECT *, {VOTE_FEATURES}, {TEXT_FEATURES}, {REVIEW_DATE} FROM reviews
    WHERE review_id IN (SELECT min(review_id) FROM reviews GROUP BY category, reviewerID, asin)
), identified AS (
    SELECT * FROM kept WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
), features AS (
    SELECT *, {BUCKET} AS bucket FROM kept WHERE voted
)"""

# messages: each delivery of the feed once. latest: the last version of each review in it.
FEED_CTES = f"""messages AS (
    SELECT *, {VOTE_FEATURES}, {TEXT_FEATURES}, {REVIEW_DATE} FROM (SELECT DISTINCT * FROM review_feed)
), latest AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (PARTITION BY category, reviewerID, asin
        ORDER BY unixReviewTime DESC NULLS LAST, delivery_id DESC) = 1
)"""

READINGS_CTE = f"readings AS (SELECT *, {VOTE_FEATURES} FROM (SELECT DISTINCT * FROM vote_readings))"

# parsed: every line of the dump, with its JSON object in `record` and its correctly typed fields.
LINES_CTES = f"""records AS (
    SELECT category, line, regexp_full_match(line, '{WHITESPACE}*') AS blank,
        (CASE WHEN json_valid(line) AND regexp_matches(line, '^{WHITESPACE}*[{{]') THEN line END)::JSON
            AS record
    FROM review_lines
), parsed AS (
    SELECT *, (record ->> 'reviewerID') AS reviewerID, (record ->> 'asin') AS asin,
        (record ->> 'reviewText') AS reviewText,
        CASE WHEN json_type(record, 'overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> 'overall' AS DOUBLE) END AS overall,
        CASE WHEN regexp_full_match((record -> 'helpful')::VARCHAR, '\\[((-?\\d+|null),?)*\\]')
            THEN try_cast(record -> 'helpful' AS BIGINT[]) END AS helpful
    FROM records
)"""
