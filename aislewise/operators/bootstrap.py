"""Confidence intervals for satisfaction, using a cluster bootstrap over reviewers.

Reviews by the same person are not independent, so the reviewer is the sampling unit. Reviewers with
the same voted and positive review counts are interchangeable, which reduces resampling billions of
reviewers to a multinomial draw over a few thousand histogram bins.
"""

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    percentile,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from aislewise.functions.sampling import SAMPLE_SEED
from aislewise.functions.votes import percentage
from aislewise.operators.metrics import satisfaction
from aislewise.operators.prepare import filter_complete_keys
from aislewise.schema import REVIEWER

NUM_RESAMPLES = 1_000
# Each category's bins are hash-partitioned into this many blocks, which are resampled in parallel.
NUM_BLOCKS = 16


def satisfaction_bootstrap(
    features: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    confidence: float = 0.95,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return each category's satisfaction and percentile bootstrap interval. Deterministic per seed."""
    histogram = (
        satisfaction(filter_complete_keys(features), by=REVIEWER)
        .groupBy("category", "voted_count", "positive_count")
        .agg(count("*").alias("people"))
        .withColumn(
            "block", pmod(xxhash64("voted_count", "positive_count"), lit(NUM_BLOCKS))
        )
    )
    reviewer_count = col("people")
    observed = histogram.groupBy("category").agg(
        F.sum(reviewer_count).alias("reviewer_count"),
        percentage(
            F.sum(reviewer_count * col("positive_count")),
            F.sum(reviewer_count * col("voted_count")),
        ).alias("satisfaction_pct"),
    )
    tail_probability = (1 - confidence) / 2
    intervals = (
        _resample(histogram, num_resamples, seed)
        .groupBy("category", "resample")
        .agg(percentage(F.sum("positive_count"), F.sum("voted_count")).alias("pct"))
        .groupBy("category")
        .agg(
            percentile("pct", tail_probability).alias("lower_pct"),
            percentile("pct", 1 - tail_probability).alias("upper_pct"),
        )
    )
    return observed.join(intervals, "category")


def _resample(histogram: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return the voted and positive review counts that each block contributes to each resample.

    All blocks in a category use a shared seed to derive the same allocation of draws to blocks. Each
    then distributes its draws across its bins. The two stages equal one exact multinomial draw.
    """
    block_sizes = (
        histogram.groupBy("category", "block")
        .agg(F.sum("people").alias("people"))
        .groupBy("category")
        .agg(sort_array(collect_list(struct("block", "people"))).alias("all"))
        .select(
            "category",
            col("all.block").alias("blocks"),
            col("all.people").alias("sizes"),
        )
    )

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        first_row = block.iloc[0]
        category_seed = [seed, crc32(first_row["category"].encode())]
        sizes = first_row["sizes"]
        draws_per_block = np.random.default_rng(category_seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )
        block_index = list(first_row["blocks"]).index(first_row["block"])
        block = block.sort_values(["voted_count", "positive_count"])
        draws_per_bin = np.random.default_rng(
            [*category_seed, 1 + block_index]
        ).multinomial(
            draws_per_block[:, block_index], block["people"] / sizes[block_index]
        )
        return pd.DataFrame(
            {
                "category": first_row["category"],
                "resample": np.arange(num_resamples),
                "voted_count": draws_per_bin @ block["voted_count"].to_numpy(),
                "positive_count": draws_per_bin @ block["positive_count"].to_numpy(),
            }
        )

    schema = (
        "category string, resample bigint, voted_count bigint, positive_count bigint"
    )
    blocks = histogram.join(broadcast(block_sizes), "category")
    return blocks.groupBy("category", "block").applyInPandas(resample_block, schema)
