"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage reads the previous stage's full output from Parquet on shared storage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve their input columns.
See the operators for how nulls and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import mixing, passages, pieces, quality, simhash
from aislewise.llm.queries import SOURCE_WEIGHTS, read_table
from aislewise.llm.tables import with_storage_position, stage_low_footprint
from aislewise.sources.scratch import discard, tidying


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or are group outliers."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact or near duplicates and repeated rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring seen earlier. Rows are kept even if no text remains."""
    return passages.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected by the mixing schedule, including repeats, in slot order."""
    mix = mixing.mix_sources(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mixing.materialize_mix(docs, mix)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the mix as verified token ids, with its `position` in slot order."""
    return pieces.encode_documents(
        with_storage_position(docs, "doc_id", "text"), carry=["position"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, keeping only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage_fn) in enumerate(STAGES):
        with tidying(spark) as keep:
            previous_docs, docs = docs, keep(
                stage_low_footprint(stage_fn(spark, docs, sf_dir))
            )
        if index:
            discard(previous_docs)
    return docs
