"""Predefined queries that run the corpus operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from aislewise.llm import (
    infilling,
    mixing,
    neighbours,
    passages,
    pieces,
    quality,
    simhash,
    urls,
)
from aislewise.llm.byte_pairs import BytePairCodec
from aislewise.llm.divergence import SourceProfiles
from aislewise.llm.suffix_tree import SuffixTree
from aislewise.llm.toxicity import ClassifierChain
from aislewise.llm.warc import Archive, header_fields
from aislewise.sources.scratch import new_scratch_dir

SOURCE_WEIGHTS = (1, 2, 3)
# WARC records require a capture timestamp, but the pages table has none.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"
URL_RULES = """(VALUES
    ('block', 'net', '/'),
    ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')
) AS rules (verdict, host, path)"""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and remaining-text hash."""
    deduped = passages.find_repeated_passages(read_table(spark, data_dir, "documents"))
    zero = lit(0).cast("long")
    return deduped.select(
        "doc_id",
        "n_bytes",
        aggregate(
            "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3; return each document's sampled word count and slot range."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_slot",
        "last_slot",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes for its language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken", ",").alias("broken_rules"),
    )


QUALITY_SIGNALS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("body")} AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        row_number() OVER () AS serial
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT serial, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), repeated AS (
    SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY serial, phrase) > 1
), covered AS (
    SELECT serial, count(DISTINCT place) AS n
    FROM (SELECT serial, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (serial)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict spam and toxicity scores for all documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("spam"), "toxic"
    )
    scores = ClassifierChain.fit(docs, labels, ["spam", "toxic"]).predict(docs)
    return scores.select(
        "doc_id", (col("toxic_score") > 0.5).alias("toxic"), "toxic_score", "spam_score"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its component (Hamming distance <= 3)."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and return record metadata."""
    archive_dir = new_scratch_dir(spark, "archive")
    Archive.of_pages(read_table(spark, data_dir, "pages"), UNKNOWN_CAPTURE_TIME).save(
        archive_dir
    )
    records = (
        Archive.load(spark, archive_dir)
        .records()
        .withColumn("fields", header_fields("record"))
    )
    fields = col("fields")
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN payload_bytes >= 100 AND row_number() OVER alike > 1
        THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN record_type = 'revisit' THEN first_value(page_id) OVER alike END AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
)
WINDOW alike AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    tree, scores = SuffixTree.fit_and_score(docs, learn=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES}")
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id, row_number() OVER () AS serial,
        {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM located LEFT JOIN {URL_RULES}
    ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(rule) DESC) = 1
"""


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the ids and decoded text."""
    encoded = BytePairCodec.load().round_trip(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the output and restored text."""
    return infilling.fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(infilling.restore_original_text(), 256).alias("restored_sha256"),
    )


INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
        [('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8))::BIGINT
            FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        '<P>' || substr(body, 1, low) AS opening,
        '<M>' || substr(body, low + 1, high - low) AS middle,
        '<S>' || substr(body, high + 1) AS closing,
        CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN low END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN high - low END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN opening || closing || middle
        WHEN 'spm' THEN closing || opening || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances per language and each source's top 50 overrepresented terms."""
    profiles = SourceProfiles.of(read_table(spark, data_dir, "documents"))
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "distance AS value", "rank"
    )
    terms = profiles.telling_terms().selectExpr(
        "lang", "source", "'term' AS part", "term AS item", "excess AS value", "rank"
    )
    return pairs.unionByName(terms)


SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source, {_LOWER_SQL.format("coalesce(text, '')")} AS body
    FROM documents
), found AS (
    SELECT serial, lang, source,
        unnest(regexp_extract_all(body, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 5)
        // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM found GROUP BY lang, term HAVING count(DISTINCT serial) >= 30
), origins AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, count(serial) AS n, 1 + 1000000000::HUGEINT * (count(serial) + 5)
        // sum(count(serial) + 5) OVER (PARTITION BY lang, source) AS p
    FROM origins JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term)
    GROUP BY lang, source, term, q
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM origins JOIN (SELECT lang, source AS item FROM origins) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
