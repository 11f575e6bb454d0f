"""Tests for the quality and toxicity classifiers, evaluated on held-out documents.

All toxic and low-quality examples are synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from rollcall.llm import queries
from rollcall.llm.arrays import sigmoid
from rollcall.llm.logistic import SparseRows, fit_logistic
from rollcall.llm.quality import STATISTICS, QualityModel, score_quality
from rollcall.llm.toxicity import ToxicityModel, _bounded_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_id,
    documents,
    prose,
    read_table,
    words,
    write_corpus,
)
from tests.support import column, make_df

# Query, label column, modulus and remainder of the held-out fold, and threshold.
CLASSIFIERS = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


def insulting(seed, count):
    rng = random.Random(seed)
    tokens = words(seed, count)
    for pos in range(0, count, 30):
        tokens[pos] = rng.choice(["Grobnik", "snarfle", "GROBNIKS!"])
    return " ".join(tokens)


def toxicity(docs, labels):
    return ToxicityModel.fit(docs, labels).score(docs)


@pytest.mark.parametrize("query, label, modulus, remainder, threshold", CLASSIFIERS)
def test_held_out_accuracy(
    spark, large_corpus_dir, query, label, modulus, remainder, threshold
):
    actual = collect_by_id(query(spark, large_corpus_dir))
    assert len(actual) == len(read_table(large_corpus_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in actual.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    labels = read_table(large_corpus_dir, "labels", "doc_id", label)
    y_true, y_pred = np.array(
        [(y, actual[doc_id].predicted) for doc_id, y in labels if actual[doc_id][1]]
    ).T
    assert (y_true == y_pred).mean() > 0.98
    assert all((y_pred[y_true == value] == value).mean() > 0.9 for value in (0, 1))


@pytest.mark.parametrize("query, label, modulus, remainder, threshold", CLASSIFIERS)
def test_scores_depend_only_on_text_and_training_labels(
    spark, tmp_path_factory, query, label, modulus, remainder, threshold
):
    def compute_scores(flip_held_out, source):
        def get_label(doc_id):
            return (doc_id % 2) ^ (
                flip_held_out
                and zlib.crc32(str(doc_id).encode()) % modulus == remainder
            )

        texts = [
            (insulting if doc_id % 2 else prose)(doc_id, 60) for doc_id in range(60)
        ] + EDGE_CASE_TEXTS * 2
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[
                (doc_id, text, source, source) for doc_id, text in enumerate(texts)
            ],
            labels=[
                (doc_id, get_label(doc_id), get_label(doc_id)) for doc_id in range(62)
            ],
        )
        return [
            row.score
            for _, row in sorted(collect_by_id(query(spark, data_dir)).items())
        ]

    baseline = compute_scores(False, "en")
    assert baseline == pytest.approx(compute_scores(True, None), abs=1e-6)
    assert baseline[60 : 60 + len(EDGE_CASE_TEXTS)] == pytest.approx(
        baseline[60 + len(EDGE_CASE_TEXTS) :]
    )
    assert baseline[60] == baseline[61]


@pytest.mark.parametrize("classify, unlearned", [(score_quality, 0.5), (toxicity, 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, classify, unlearned):
    docs_df = documents(spark, [prose(doc_id, 30) for doc_id in range(4)] + [None])
    for labels, low, high in [
        ([], unlearned, unlearned),
        ([(0, 0, 0), (1, 0, 0)], 0, 0.3),
    ]:
        (score,) = set(
            column(
                classify(docs_df, make_df(spark, labels, SCHEMAS["labels"])), "score"
            )
        )
        assert low <= score <= high


def test_toxicity_model_generalizes_to_unseen_spellings_and_lengths(spark):
    texts = [
        (prose if doc_id % 4 else insulting)(doc_id, 40 + doc_id)
        for doc_id in range(200)
    ]
    labels_df = make_df(
        spark,
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)],
        SCHEMAS["labels"],
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df, sample_rows=60)
    variant_text = f"{prose('short', 30)} grobnikish, unSNARFLEd"
    unseen_texts = [variant_text, insulting("long", 50_000), prose("long", 50_000), ""]
    scores = collect_by_id(model.score(documents(spark, unseen_texts)))
    assert [scores[doc_id].score >= 0.5 for doc_id in range(4)] == [
        True,
        True,
        False,
        False,
    ]


def test_training_sample_respects_row_and_byte_limits(spark):
    rows = [
        *((doc_id, doc_id % 2, 10 + 90 * (doc_id % 2)) for doc_id in range(100)),
        *[(100, 0, 1)] * 50,
    ]
    sample_df = _bounded_sample(
        make_df(spark, rows, "doc_id long, label int, bytes int"), 20, 550
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {0: 20, 1: 5}


def test_discriminant_matches_reference_formula(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 // 2
    features = rng.normal(labels, 1 + labels, (len(STATISTICS), 300)).T
    train_df = make_df(
        spark, zip(features, labels), "statistics array<double>, label int"
    )
    model = QualityModel.fit(train_df, pooling=0.2, shrinkage=0.1)

    classes = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)

    def log_density(samples):
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(features.var(axis=0))
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    actual = column(
        train_df.select(model.score(col("statistics")).alias("score")), "score"
    )
    assert actual == pytest.approx(
        sigmoid(log_density(classes[1]) - log_density(classes[0]))
    )


def test_logistic_fit_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((200, 8)) * (rng.random((200, 8)) < 0.5)
    targets = sigmoid(matrix @ np.arange(8) - 1)
    counts = rng.integers(1, 50, 200)
    row_indices, col_indices = np.nonzero(matrix)
    features = SparseRows(row_indices, col_indices, matrix[row_indices, col_indices])
    weights, intercept = fit_logistic(features, 8, targets, counts, penalty=2)
    residuals = counts * (sigmoid(matrix @ weights + intercept) - targets)
    assert matrix.T @ residuals + 2 * weights == pytest.approx(np.zeros(8), abs=1e-3)
