"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Categories are correlated, so each is predicted from the text and from the predicted probabilities
of the preceding categories. To avoid leakage, later models are trained on out-of-fold predictions,
with the held-out fold excluded from both feature selection and model fitting.

The terms of a text are its words, their prefixes (to cover inflected forms), and their last two
characters before normalization (to capture all-caps text and symbols). Spark counts all terms in
the labelled sample and selects the discriminative ones. Only the selected features are collected
to the driver to fit the weights.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from aislewise.llm.batches import (
    split_batches_by_bytes,
    flatten,
    lookup_indices,
    unflatten_lists,
)
from aislewise.llm.logistic import LogisticModel, SparseMatrix
from aislewise.llm.tables import stage_low_footprint
from aislewise.llm.text import or_empty
from aislewise.sources.scratch import discard

STEM_LENGTHS = range(3, 9)
# G-statistic threshold for feature selection. About one term in 10,000 exceeds it by chance.
MIN_EVIDENCE = 15.0
_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category. Features are `terms`, then the earlier categories' probabilities."""

    categories: tuple[str, ...]
    terms: pa.Array
    models: tuple[LogisticModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_labelled: int = 30_000,
        folds: int = 4,
        penalty: float = 0.3,
    ) -> Self:
        """Fit one model for each of `categories` (0/1 columns of `labels`), in the order given.

        Trains on the full text of at most `max_labelled` documents, sampled by a hash of `doc_id`,
        which bounds the data collected to the driver. Each model uses every term whose G statistic
        is at least `MIN_EVIDENCE`. A null label excludes the document from that category only. Null
        ids are dropped, and duplicate ids are merged using their maximum labels and minimum text.
        """
        sample = stage_low_footprint(
            _labelled_sample(docs, labels, categories, max_labelled, folds)
        )
        selected = _select_discriminative_terms(
            sample, len(categories), folds
        ).toArrow()
        terms = pc.unique(selected["term"]).sort()
        fold_ids, targets, features = _collect_training_data(
            sample, terms, len(categories)
        )
        discard(sample)

        def fit_excluding_fold(
            held_out: int, category: int, features: SparseMatrix
        ) -> LogisticModel:
            term_filter = (pc.field("category") == category) & (
                pc.field("left_out") == held_out
            )
            feature_mask = np.arange(features.shape[1]) >= len(terms)
            feature_mask[
                lookup_indices(
                    selected.filter(term_filter)["term"].combine_chunks(), terms
                )
            ] = True
            row_mask = (targets[:, category] >= 0) & (fold_ids != held_out)
            return LogisticModel.fit(
                features.only(row_mask, feature_mask),
                targets[row_mask, category],
                penalty,
            )

        models = [fit_excluding_fold(folds, 0, features)]
        for category in range(1, len(categories)):
            oof_predictions = np.zeros(len(fold_ids))
            for held_out in range(folds):
                predictions = fit_excluding_fold(
                    held_out, category - 1, features
                ).predict(features)
                oof_predictions[fold_ids == held_out] = predictions[
                    fold_ids == held_out
                ]
            features = features.with_column(oof_predictions)
            models.append(fit_excluding_fold(folds, category, features))
        return cls(tuple(categories), terms, tuple(models))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and one `<category>_score` probability per category for each row.

        Scores the full text without a shuffle. Null or empty text gets the same score as any text
        with no selected terms. Rows are scored independently, so ids may be null or duplicated. A
        category that had no training labels always scores 0.5.
        """
        score_cols = [f"{category}_score" for category in self.categories]

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
                features = _featurize(batch["text"], self.terms)
                scores = {}
                for name, model in zip(score_cols, self.models):
                    scores[name] = model.predict(features)
                    features = features.with_column(scores[name])
                yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

        texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
        return texts.mapInArrow(
            score_batches,
            "doc_id long" + "".join(f", `{n}` double" for n in score_cols),
        )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], size: int, folds: int
) -> DataFrame:
    """Sample up to `size` texts with their `fold` and `labels`, where -1 marks a missing label."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    label_cols = (
        coalesce(F.max(col(name).cast("int")), lit(-1)) for name in categories
    )
    sampled_labels = stage_low_footprint(
        labels.filter(isnotnull("doc_id"))
        .groupBy(doc_id)
        .agg(F.array(*label_cols).alias("labels"))
        .filter(array_max("labels") >= 0)
        .join(docs.select(doc_id).distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    return (
        docs.select(doc_id, or_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("doc_id"), lit(folds)))
    )


def _collect_training_data(
    sample: DataFrame, terms: pa.Array, num_categories: int
) -> tuple[np.ndarray, np.ndarray, SparseMatrix]:
    """Collect folds, labels and features sorted by `doc_id`, using 12 bytes per nonzero entry."""
    featurized = sample.mapInArrow(
        partial(_featurize_sample, terms=terms),
        "doc_id long, fold long, labels array<int>, columns array<int>, values array<float>",
    )
    _, fold_ids, targets, columns, values = (
        featurized.toArrow().sort_by("doc_id").columns
    )
    rows = np.arange(len(fold_ids), dtype=np.int32).repeat(
        pc.list_value_length(columns).to_numpy()
    )
    targets, columns, values = (
        pc.list_flatten(a).to_numpy() for a in (targets, columns, values)
    )
    features = SparseMatrix(rows, columns, values, (len(fold_ids), len(terms)))
    return fold_ids.to_numpy(), targets.reshape(-1, num_categories), features


def _select_discriminative_terms(
    sample: DataFrame, num_categories: int, folds: int
) -> DataFrame:
    """Select terms overrepresented in the positive class, per `category` and `left_out` fold.

    `left_out == folds` matches no fold, so it selects the terms for the final model.
    """
    count_cols = [f"n{i}" for i in range(2 * num_categories * folds)]
    schema = ", ".join(["term string", *(f"{name} int" for name in count_cols)])
    counts = stage_low_footprint(
        sample.mapInArrow(partial(_count_terms, folds=folds), schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = counts.filter(isnull("term")).first() or dict.fromkeys(count_cols, 0)
    cols_by_category = np.array(count_cols).reshape(num_categories, 2, folds)

    def build_g_test(category: int, held_out: int) -> Column:
        cols_by_class = cols_by_category[category][
            :, np.arange(folds) != held_out
        ].tolist()
        doc_freqs = [sum(map(col, columns)) for columns in cols_by_class]
        class_sizes = [
            sum(totals[name] for name in columns) for columns in cols_by_class
        ]
        return struct(
            lit(category).alias("category"),
            lit(held_out).alias("left_out"),
            _g_statistic(doc_freqs, class_sizes).alias("evidence"),
        )

    g_tests = [
        build_g_test(category, fold)
        for category in range(num_categories)
        for fold in range(folds + 1)
    ]
    term_scores = counts.select("term", inline(F.array(*g_tests)))
    return term_scores.filter(col("evidence") >= MIN_EVIDENCE)


def _g_statistic(doc_freqs: list[Column], class_sizes: list[int]) -> Column:
    """Return a term's G statistic, or null unless it is overrepresented in the positive class."""
    negatives, positives = doc_freqs
    summands = (
        when(
            count > 0,
            count * ln(count * sum(class_sizes) / ((negatives + positives) * size)),
        )
        for count, size in zip(doc_freqs, class_sizes)
    )
    return when(
        positives * class_sizes[0] > negatives * class_sizes[1],
        2 * sum(map(zeroifnull, summands)),
    )


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, Iterator[pa.Array]]:
    """Return each token's row and vocabulary index, and the vocabulary's terms by term type."""
    rows, tokens = flatten(pc.utf8_split_whitespace(texts))
    encoded = tokens.dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
    lengths = pc.utf8_length(normalized)

    def tag_terms(term_type: str, values: pa.Array, is_valid: pa.Array) -> pa.Array:
        return pc.if_else(
            is_valid, pc.binary_join_element_wise(term_type, values, " "), None
        )

    def iter_term_arrays() -> Iterator[pa.Array]:
        yield tag_terms("word", normalized, pc.greater(lengths, 0))
        suffixes = pc.utf8_slice_codeunits(encoded.dictionary, -2)
        yield tag_terms("ending", suffixes, pc.not_equal(suffixes, ""))
        for n in STEM_LENGTHS:
            yield tag_terms(
                "stem",
                pc.utf8_slice_codeunits(normalized, 0, n),
                pc.greater_equal(lengths, n),
            )

    return rows, encoded.indices.to_numpy(), iter_term_arrays()


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs and their counts, ignoring column -1."""
    packed_keys, counts = np.unique(
        (rows << 32 | columns)[columns >= 0], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _featurize(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Build a document-term matrix of sublinear term frequencies, 1 + log(count)."""
    rows, token_ids, term_arrays = _extract_terms(texts)
    entries = [
        _count_cells(rows, lookup_indices(array, terms)[token_ids])
        for array in term_arrays
    ]
    rows, columns, counts = np.hstack(entries)
    return SparseMatrix(rows, columns, 1 + np.log(counts), (len(texts), len(terms)))


def _count_terms(
    batches: Iterable[pa.RecordBatch], folds: int
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies by category, label and fold. The null term carries the totals."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        targets = batch["labels"].flatten().to_numpy().reshape(len(batch), -1).T
        fold_ids = batch["fold"].to_numpy()
        rows, token_ids, term_arrays = _extract_terms(batch["text"])
        postings = [
            (pa.nulls(1, pa.string()), np.arange(len(batch)), np.zeros(len(batch), int))
        ]
        for encoded in (array.dictionary_encode() for array in term_arrays):
            columns = encoded.indices.fill_null(-1).to_numpy()[token_ids]
            postings.append((encoded.dictionary, *_count_cells(rows, columns)[:2]))
        for terms, doc_rows, columns in postings:
            counts = []
            for target in targets:
                bins = ((target * folds + fold_ids)[doc_rows] * len(terms) + columns)[
                    target[doc_rows] >= 0
                ]
                histogram = np.bincount(bins, minlength=2 * folds * len(terms)).astype(
                    np.int32
                )
                counts.extend(histogram.reshape(2 * folds, len(terms)))
            yield pa.record_batch(
                {"term": terms, **{f"n{i}": n for i, n in enumerate(counts)}}
            )


def _featurize_sample(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        features = _featurize(batch["text"], terms)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "fold", "labels")},
                "columns": unflatten_lists(
                    features.rows, features.columns.astype(np.int32), len(batch)
                ),
                "values": unflatten_lists(
                    features.rows, features.values.astype(np.float32), len(batch)
                ),
            }
        )
