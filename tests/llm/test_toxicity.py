"""Tests for the toxicity classifier. The "offensive" words and their labels are synthetic."""

from collections import Counter
from math import log
from random import Random
from string import punctuation

import numpy as np
import pytest
from pyspark.sql.functions import col

from aislewise.llm import queries, toxicity
from aislewise.llm.logistic import LogisticModel, SparseMatrix
from aislewise.llm.toxicity import ClassifierChain
from tests.compare import rows_of
from tests.llm.corpora import (
    write_tables,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df

LABELS_SCHEMA = "doc_id long, insult int, threat int"


def reference_term_counts(text: str | None) -> Counter:
    counts = Counter()
    for word in (text or "").split():
        normalized = word.lower().strip(punctuation)
        counts.update(
            [("ending", word[-2:]), *[("word", normalized)] * bool(normalized)]
        )
        counts.update(
            ("stem", normalized[:n]) for n in range(3, 9) if len(normalized) >= n
        )
    return counts


def reference_scores(
    counts: list[Counter], upstream_scores: list, labels: dict[int, int]
) -> np.ndarray:
    """Select terms and fit on the rows in `labels` using dense Newton steps, then score every row."""
    class_sizes = Counter(labels.values())

    def is_predictive(term: tuple) -> bool:
        doc_freq = Counter(
            label for row, label in labels.items() if term in counts[row]
        )
        g_statistic = 2 * sum(
            n * log(n * len(labels) / doc_freq.total() / class_sizes[label])
            for label, n in doc_freq.items()
        )
        return (
            g_statistic >= 15
            and doc_freq[1] * class_sizes[0] > doc_freq[0] * class_sizes[1]
        )

    terms = filter(is_predictive, set().union(*(counts[row] for row in labels)))
    columns = [
        [
            1 + log(doc_counts[term]) if term in doc_counts else 0
            for doc_counts in counts
        ]
        for term in terms
    ]
    matrix = np.column_stack([*columns, *upstream_scores, np.ones(len(counts))])
    x_train = matrix[list(labels)]
    y_train = np.array(list(labels.values()))
    prior = log((class_sizes[1] + 0.5) / (class_sizes[0] + 0.5))
    weights = np.zeros(matrix.shape[1])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-prior - x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + 0.3 * np.eye(
            len(weights)
        )
        weights += (
            np.linalg.solve(hessian, x_train.T @ (y_train - probs) - 0.3 * weights) / 2
        )
    return 1 / (1 + np.exp(-prior - matrix @ weights))


def test_chain_matches_brute_force_including_edge_cases(spark):
    rng, rows, label_rows = Random(5), [], []
    for doc_id in range(100, 400):
        is_insult, is_threat = rng.random() < 0.4, rng.random() < 0.5
        text = f"{generate_text(doc_id, 4)} {'Zorq! ' * is_insult * (doc_id % 3)}{'jyxv' * (is_insult and is_threat)}"
        rows.append((doc_id, text))
        noisy_labels = (
            int(true_label != (rng.random() < 0.1))
            for true_label in (is_insult, is_insult and is_threat)
        )
        label_rows.append((doc_id, *noisy_labels))
    docs = documents(spark, rows + edge_case_rows())
    chain = ClassifierChain.fit(
        docs, create_df(spark, label_rows, LABELS_SCHEMA), ["insult", "threat"]
    )

    # Labelled texts appear twice: once for training and again among the rows to score.
    counts = [reference_term_counts(row[1]) for row in rows + rows + edge_case_rows()]
    folds = np.array(rows_of(docs.selectExpr("pmod(xxhash64(doc_id), 4)")))[
        : len(rows), 0
    ]
    insult_labels, threat_labels = (
        {i: row[column] for i, row in enumerate(label_rows)} for column in (1, 2)
    )
    insult_scores = reference_scores(counts, [], insult_labels)
    for fold in range(4):
        train_labels = {
            row: label for row, label in insult_labels.items() if folds[row] != fold
        }
        held_out = np.flatnonzero(folds == fold)
        insult_scores[held_out] = reference_scores(counts, [], train_labels)[held_out]
    expected = np.column_stack(
        [insult_scores, reference_scores(counts, [insult_scores], threat_labels)]
    )[len(rows) :]
    actual = np.array(rows_of(chain.predict(docs).drop("doc_id")))
    assert actual == pytest.approx(expected, abs=1e-3)


def test_held_out_documents_are_classified(spark, medium_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    held_out = col("doc_id") % 4 == 0
    data_dir = write_tables(tmp_path, documents=docs, labels=labels.filter(~held_out))
    predictions = dict(
        rows_of(queries.toxicity_scores(spark, data_dir).select("doc_id", "toxic"))
    )
    ground_truth = rows_of(labels.filter(held_out).select("doc_id", "toxic"))
    assert len(predictions) == docs.count()
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in ground_truth if toxic]) >= 0.7
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in ground_truth if not toxic])
        <= 0.03
    )


def test_downstream_model_uses_upstream_scores_when_labels_are_missing(spark):
    insults = ["zorq", "jyxv", "", ""]
    docs = documents(
        spark, [(i, f"{generate_text(i, 10)} {insults[i % 4]} end") for i in range(400)]
    )
    rows = [
        (i, int(i % 4 < 2), None if i % 4 == 1 else int(i % 4 == 0)) for i in range(400)
    ]
    chain = ClassifierChain.fit(
        docs, create_df(spark, rows, LABELS_SCHEMA), ["insult", "threat"]
    )
    assert chain.models[1].weights[-1] > 0

    new_docs = documents(
        spark, [(1, "you JYXV!"), (2, f"{generate_text(1, 20_000)} zorq"), (3, "hello")]
    )
    scores = {row.doc_id: row for row in chain.predict(new_docs).collect()}
    assert scores[1].insult_score > 0.5 > scores[3].insult_score
    assert (
        scores[2].threat_score > 0.9
        and scores[1].threat_score > 2 * scores[3].threat_score
    )


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MIN_EVIDENCE", 0.0)
    rng = Random(1)
    docs = documents(spark, [(i, generate_text(i, 6, letters=8)) for i in range(200)])
    random_labels = [rng.randint(0, 1) for _ in range(200)]
    original_fit = LogisticModel.fit
    captured_features = []

    def spy_fit(features, *args):
        captured_features.append(features)
        return original_fit(features, *args)

    monkeypatch.setattr(LogisticModel, "fit", spy_fit)
    labels = create_df(
        spark,
        [(i, label, label) for i, label in enumerate(random_labels)],
        LABELS_SCHEMA,
    )
    chain = ClassifierChain.fit(docs, labels, ["insult", "threat"])
    in_sample = chain.models[0].predict(captured_features[0])
    out_of_fold = captured_features[-1].values[-200:]
    assert np.corrcoef(in_sample, random_labels)[0, 1] > 0.95
    assert abs(np.corrcoef(out_of_fold, random_labels)[0, 1]) < 0.25


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    insults = [f"{n:04}zq" for n in range(2_000)]
    toxic_texts = [" ".join(insults[i % 1_000 :: 1_000]) for i in range(8_000)]
    texts = toxic_texts + ["have a nice day"] * 16_000
    labels = create_df(
        spark,
        [(i, int(i < len(toxic_texts)), 0) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    chain = ClassifierChain.fit(documents(spark, enumerate(texts)), labels, ["insult"])
    weights = dict(zip(chain.terms.to_pylist(), chain.models[0].weights))
    assert sum(weights.get(f"word {insult}", 0) > 0 for insult in insults) == len(
        insults
    )


def test_handles_edge_cases_with_single_class_or_missing_labels(strained):
    docs = with_conflicting_columns(documents(strained, edge_case_rows()))
    rows = [
        (1, 0, None),
        (1, 0, None),
        (3, 0, None),
        (4, 0, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    labels = with_conflicting_columns(create_df(strained, rows, LABELS_SCHEMA))
    scores = rows_of(
        ClassifierChain.fit(docs, labels, ["insult", "threat"]).predict(docs)
    )
    assert [row[0] for row in scores] == [row[0] for row in edge_case_rows()]
    assert all(0 < insult < 0.2 and threat == 0.5 for _, insult, threat in scores)


def test_logistic_fit_converges_to_minimum():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.4)
    labels = (dense[:, 0] - dense[:, 1] + rng.normal(size=300) > 0).astype(int)
    features = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    model = LogisticModel.fit(features, labels, penalty=2.0)
    gradient = dense.T @ (labels - model.predict(features)) - 2.0 * model.weights
    assert gradient == pytest.approx(0, abs=1e-3)


def test_sparse_matrix_preserves_32_bit_dtypes_and_multiplies_in_blocks():
    rng = np.random.default_rng(5)
    dense = rng.random((3_000, 100), np.float32)
    rows, columns = (index.astype(np.int32) for index in dense.nonzero())
    row_mask = np.arange(3_000) % 7 > 0
    extra_column = np.ones(3_000)
    vector = rng.normal(size=101)
    matrix = SparseMatrix(rows, columns, dense[rows, columns], dense.shape).with_column(
        extra_column
    )
    matrix = matrix.only(row_mask, np.ones(101, bool))
    assert sum(array.itemsize for array in matrix[:3]) == 12
    assert matrix.times(vector) == pytest.approx(
        np.column_stack([dense, extra_column])[row_mask] @ vector
    )
