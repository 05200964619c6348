"""Approximate nearest-neighbour search by cosine similarity, with one small-world graph per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. The index is
a table with one row per shard, and can be saved and reused. Queries are sent to every shard in
blocks, and the per-shard top-k results are merged for each query.

A row is ignored if its id is null, or its vector is null, empty, all zeros, or has a null or
non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
Vectors are compared only with others of the same dimension.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.batches import concat_ranges
from aislewise.llm.small_world import SmallWorldGraph
from aislewise.llm.tables import stage_low_footprint

_BLOCK_QUERIES = 4096
_BLOCK_BYTES = 2**23
_SEARCHED_AT_ONCE = 128
_INDEX = """shard int, dimension int, degree int, vectors binary, links array<int>,
    ids array<long>, copies array<long>"""


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam: int = 80,
    shard_bytes: int = 2**25,
) -> DataFrame:
    """Index all valid (`vec_id`, `embedding`) rows, in shards that fit in a task's memory.

    Each shard is limited to roughly `shard_bytes` of double-precision vectors and `shard_rows` rows.
    Larger shards mean fewer shards to search, but need a wider beam for the same recall.

    Each index row holds the shard's distinct `vectors`, its flattened `links`, and the `ids` and
    number of `copies` of each vector. A node has `degree` links in the upper layers and twice as
    many in the base layer, chosen from the `beam` nearest candidates found when it was inserted.
    """
    num_shards = _count_partitions(embeddings, shard_rows, shard_bytes)
    shard_id = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")

    def build(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, degree, beam)

    sharded = (
        _select_valid_vectors(embeddings)
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
    )
    return stage_low_footprint(
        sharded.groupBy("shard", "dimension").applyInArrow(build, _INDEX)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None = 160
) -> DataFrame:
    """Return the top `k` neighbours per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `embedding` columns, and a query never matches its own id.
    Scores are double-precision cosine similarities of the original vectors, with ties broken by the
    smaller id. A wider `beam` improves recall, and None runs an exact brute-force search.
    """
    queries = stage_low_footprint(_select_valid_vectors(queries))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    block_id = pmod(
        xxhash64("vec_id"),
        lit(_count_partitions(queries, _BLOCK_QUERIES, _BLOCK_BYTES)),
    )
    query_blocks = (
        queries.groupBy("dimension", block_id.alias("block"))
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    # Force a sort-merge join: Spark underestimates the size of exploded rows and might broadcast them.
    candidates = query_blocks.join(
        index.hint("merge"), ["shard", "dimension"]
    ).mapInArrow(
        partial(_search_shards, k=k, beam=beam),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _count_partitions(vectors: DataFrame, max_rows: int, max_bytes: int) -> int:
    """Return the number of equal-sized partitions needed to stay within the row and byte limits."""
    num_rows, num_components = vectors.agg(
        count("*"), F.sum(array_size("embedding"))
    ).first()
    return max(
        ceil(num_rows / max_rows), ceil(8 * (num_components or 0) / max_bytes), 1
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        rows.filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").cast("array<double>").alias("embedding"))
        .withColumn("dimension", size("embedding"))
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert the vectors to a matrix, scaling each row by a power of two.

    This leaves cosine similarities bit-identical, and prevents overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build one index row. Duplicate vectors share a node, or they would link only to each other."""
    ids = rows["vec_id"].to_numpy()
    unique_vectors, inverse = np.unique(
        _to_scaled_matrix(rows["embedding"].combine_chunks()),
        axis=0,
        return_inverse=True,
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[inverse]
    graph = SmallWorldGraph.build(vectors / _norms(vectors)[:, None], degree, beam)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimension": rows["dimension"][:1],
            "degree": pa.array([degree], pa.int32()),
            "vectors": [vectors.tobytes()],
            "links": [graph.links],
            "ids": [ids[np.lexsort((ids, node_ids))]],
            "copies": [np.bincount(node_ids)],
        }
    )


class _IndexShard:
    """A searchable shard, deserialized from one row of the index."""

    def __init__(self, row: dict[str, pa.Scalar]) -> None:
        self.vectors = np.frombuffer(row["vectors"].as_py()).reshape(
            -1, row["dimension"].as_py()
        )
        self.norms = _norms(self.vectors)
        links, self.ids, self.copies = (
            row[name].values.to_numpy() for name in ("links", "ids", "copies")
        )
        self.first_id = np.cumsum(self.copies) - self.copies
        self.graph = SmallWorldGraph(
            self.vectors / self.norms[:, None], row["degree"].as_py(), links
        )

    def search(
        self, queries: pa.StructArray, k: int, beam: int | None
    ) -> pa.RecordBatch:
        query_ids = queries.field("vec_id").to_numpy()
        query_vectors = _to_scaled_matrix(queries.field("embedding"))
        norms = _norms(query_vectors)
        if beam is None:
            candidates = [np.arange(len(self.vectors))] * len(query_vectors)
        else:
            candidates = self.graph.search(
                query_vectors / norms[:, None], max(beam, k + 1)
            )

        result_ids, result_scores = [], []
        for query_id, query_vector, norm, nodes in zip(
            query_ids, query_vectors, norms, candidates
        ):
            nodes = nodes[nodes >= 0]
            cosines = (self.vectors[nodes] * query_vector).sum(axis=1) / (
                self.norms[nodes] * norm
            )
            # A node's ids are sorted and ties go to the smaller id, so the first k + 1 are enough
            # even if one of them is the query's own.
            counts = np.minimum(self.copies[nodes], k + 1)
            ids = self.ids[concat_ranges(self.first_id[nodes], counts)]
            scores = np.repeat(cosines, counts)
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            result_ids.append(ids[top_k])
            result_scores.append(scores[top_k])
        return pa.record_batch(
            {
                "query_id": np.repeat(query_ids, list(map(len, result_ids))),
                "vec_id": np.concatenate(result_ids),
                "score": np.concatenate(result_scores),
            }
        )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, beam: int | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.column_names, values))
            shard = _IndexShard(row)
            queries = row["queries"].values
            for start in range(0, len(queries), _SEARCHED_AT_ONCE):
                yield shard.search(queries[start : start + _SEARCHED_AT_ONCE], k, beam)
