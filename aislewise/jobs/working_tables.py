"""Jobs for interactive analysis that create or use named tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from aislewise.functions.sampling import SAMPLE_SEED, sampling_hash
from aislewise.functions.votes import VOTE_THRESHOLD, mask_below_vote_threshold
from aislewise.operators.dedupe import dedupe_reviews
from aislewise.operators.features import helpfulness_ratio, unpack_votes, word_counts
from aislewise.operators.prepare import filter_by_votes, nested_samples, project_reviews
from aislewise.sources.named import TempTables, materialize
from aislewise.sources.scratch import stage

TRIAL_PER_MILLE = (1, 100)


def build_voted_table(
    deduped_df: DataFrame, name: str, threshold: int = VOTE_THRESHOLD
) -> DataFrame:
    """Materialize the reviews with more than `threshold` votes as the table `name`.

    Runs three steps, each overwriting the table: add the helpfulness ratio, drop the raw `helpful`
    column, and filter by vote count.
    """
    table_df = materialize(helpfulness_ratio(unpack_votes(deduped_df)), name)
    table_df = materialize(project_reviews(table_df, drop=["helpful"]), name)
    materialize(filter_by_votes(table_df, threshold), name)
    return deduped_df.sparkSession.table(name)


def word_count_trial(
    reviews_df: DataFrame,
    per_mille: Sequence[int] = TRIAL_PER_MILLE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Count words in seeded samples of the reviews above the vote threshold, as a trial run.

    Takes raw reviews so that only the text of sampled rows is shuffled. The samples and their
    word counts are stored in temporary tables, which are dropped when the trial ends.
    """
    spark = reviews_df.sparkSession
    is_sample_candidate = sampling_hash("review_id", seed) < max(per_mille) / 1000
    masked_text = mask_below_vote_threshold(
        when(is_sample_candidate, col("reviewText"))
    )
    masked_df = unpack_votes(reviews_df).withColumn("reviewText", masked_text)
    voted_df = filter_by_votes(dedupe_reviews(masked_df, order_by=["review_id"]))
    sample_rates = explode(lit(list(per_mille)).cast("array<bigint>")).alias(
        "per_mille"
    )
    population_df = (
        voted_df.groupBy("category")
        .agg(count("*").alias("voted_count"))
        .select("category", sample_rates, "voted_count")
    )
    key_cols = ["category", "per_mille", "review_id"]
    with TempTables(spark) as temp_tables:
        nested_df = nested_samples(voted_df, per_mille, "review_id", seed)
        sample_df = temp_tables.keep(
            nested_df.select(*key_cols, "reviewText"), "trial_sample"
        )
        counts_df = temp_tables.keep(
            word_counts(sample_df, key_cols), "trial_word_counts"
        )
        summary_df = (
            population_df.unionByName(counts_df, allowMissingColumns=True)
            .groupBy("category", "per_mille")
            .agg(
                F.max("voted_count").alias("voted_count"),
                count("review_id").alias("sampled_count"),
                coalesce(F.sum("word_count"), lit(0)).alias("sampled_words"),
            )
        )
        return stage(summary_df)
