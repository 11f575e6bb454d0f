"""Tests for the models, evaluated on held-out accounts and small datasets."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollcall.models import queries
from rollcall.models.countries import predict_countries
from rollcall.models.habits import photo_habit_clusters
from rollcall.models.scores import _train, ban_risk_scores, dormancy_scores
from rollcall.schemas import STORED_PROFILE
from rollcall.sources.tables import CRAWL_END, Tables
from rollcall.sql import newest
from rollcall.store.current import get_latest_rows
from tests.support import assert_matches_sql, to_multiset, column, make_df, seen, user


def is_every_fifth_id():
    return col("id") % 5 == 0


def held_out_auc(scores_df):
    holdout_pdf = scores_df.where("held_out AND label IS NOT NULL").toPandas()
    labels = holdout_pdf.label.to_numpy(bool)
    ranks = holdout_pdf.score.rank().to_numpy()
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)


@pytest.fixture
def accounts(spark, awkward_dir):
    return get_latest_rows(Tables(spark, awkward_dir).users)


def test_dormancy(spark, crawl_dir):
    scores_df = queries.learn_dormancy(spark, crawl_dir)
    labels_sql = f"""SELECT id, id % 5 = 0 AS held_out, last_seen.time < 1687046400 AS label
        FROM {newest()} WHERE deactivated IS NULL"""
    assert_matches_sql(scores_df.drop("score"), crawl_dir, labels_sql)
    assert all(0 <= score <= 1 for score in column(scores_df, "score"))
    assert held_out_auc(scores_df) >= 0.7


def test_ban_risk(spark, crawl_dir):
    scores_df = queries.learn_ban_risk(spark, crawl_dir)
    labels_sql = f"""SELECT id, id % 5 = 0 AS held_out, deactivated IS NOT NULL AS label
        FROM {newest()} WHERE deactivated IS DISTINCT FROM 'deleted'"""
    assert_matches_sql(scores_df.drop("score"), crawl_dir, labels_sql)
    assert all(0 <= score <= 1 for score in column(scores_df, "score"))
    assert held_out_auc(scores_df) >= 0.63


def test_held_out_visits_do_not_leak_into_dormancy_scores(accounts):
    dummy_visit = struct(lit(0).cast("long").alias("time"), lit(1).alias("platform"))
    last_seen = when(is_every_fifth_id(), dummy_visit).otherwise(col("last_seen"))
    before_df = dormancy_scores(accounts, CRAWL_END)
    after_df = dormancy_scores(accounts.withColumn("last_seen", last_seen), CRAWL_END)
    assert to_multiset(before_df.select("id", "score")) == to_multiset(
        after_df.select("id", "score")
    )


def test_held_out_bans_and_hidden_fields_do_not_leak_into_ban_scores(accounts):
    status = col("deactivated")
    new_status = when(is_every_fifth_id() & status.isNull(), "banned").otherwise(status)
    modified_df = accounts.withColumns(
        {"deactivated": new_status, "is_closed": lit(True)}
    )
    before, after = (
        to_multiset(ban_risk_scores(df).select("id", "score"))
        for df in (accounts, modified_df)
    )
    assert before == after


def test_scores_are_constant_for_single_class_training_data(spark):
    visits = {n: seen(0 if n % 5 else CRAWL_END) for n in range(20)}
    rows = [user(n, first_name=str(n), last_seen=visit) for n, visit in visits.items()]
    users_df = make_df(spark, rows, STORED_PROFILE)
    assert len(set(column(dormancy_scores(users_df, CRAWL_END), "score"))) == 1
    assert len(set(column(ban_risk_scores(users_df), "score"))) == 1


def test_missing_country(spark, crawl_dir):
    result_df = queries.learn_missing_country(spark, crawl_dir)
    labels_sql = f"""SELECT id, id % 5 = 0 AS held_out, country.id AS country_id FROM {newest()}
        WHERE first_name NOT IN ('', 'DELETED') OR last_name NOT IN ('', 'DELETED')"""
    assert_matches_sql(result_df.drop("predicted_country_id"), crawl_dir, labels_sql)
    pdf = result_df.toPandas()
    labeled_pdf = pdf[pdf.country_id.notna()]
    train_pdf = labeled_pdf[~labeled_pdf.held_out]
    holdout_pdf = labeled_pdf[labeled_pdf.held_out]
    assert set(pdf.predicted_country_id) <= set(train_pdf.country_id)
    baseline = (holdout_pdf.country_id == train_pdf.country_id.mode()[0]).mean()
    assert (
        holdout_pdf.country_id == holdout_pdf.predicted_country_id
    ).mean() >= baseline + 0.1


def test_predicted_countries_come_from_training_rows_only(spark):
    def predict(rows):
        result_df = predict_countries(make_df(spark, rows, STORED_PROFILE))
        return dict(result_df.select("id", "predicted_country_id").collect())

    holdout_rows = [
        user(5, last_name="Berg", country={"id": 9}),
        user(10, first_name="Unseen"),
    ]
    train_rows = [
        user(1, last_name="Berg", country={"id": -2}),
        user(2, first_name="DELETED"),
    ]
    assert predict(holdout_rows) == {5: None, 10: None}
    assert predict(holdout_rows + train_rows) == {1: -2, 5: -2, 10: -2}


def test_predicts_rarest_country_among_many_classes(spark):
    codes = [*range(260), *range(260), 999]
    rows = [
        user(5 * n + 1, last_name=f"of{c}", country={"id": c})
        for n, c in enumerate(codes)
    ]
    result_df = predict_countries(make_df(spark, rows, STORED_PROFILE)).where(
        "country_id = 999"
    )
    assert column(result_df, "predicted_country_id") == [999]


def test_logistic_regression_converges(spark):
    tokens = array(*(concat(lit(f"{m}="), col("id") % m) for m in (3, 7, 101)))
    label = pmod(xxhash64("id"), lit(20)) < col("id") % 3 + col("id") % 7
    train_df = spark.range(5000, numPartitions=2).withColumns(
        {"tokens": tokens, "label": label}
    )
    *_, previous_loss, final_loss = (
        _train(train_df, 5000).stages[-1].summary.objectiveHistory
    )
    assert previous_loss - final_loss < 1e-6 * final_loss


def test_rare_features_do_not_slow_convergence_or_change_the_solution(
    spark, monkeypatch
):
    monkeypatch.setattr("rollcall.models.scores._SCALED_FROM", 20_000)
    id_col = col("id")
    features = id_col % 3, id_col % 7, floor(F.pow(id_col / 20_000, 8) * 5000)
    tokens = array(*(concat(lit(f"{n}="), value) for n, value in enumerate(features)))
    label = pmod(xxhash64("id"), lit(100)) < id_col % 3 + id_col % 7
    train_df = spark.range(20_000, numPartitions=1).withColumns(
        {"tokens": tokens, "label": label}
    )
    hasher, fitted = _train(train_df, 20_000).stages
    baseline = LogisticRegression(
        regParam=fitted.getRegParam(), standardization=False, maxIter=999
    )
    baseline = baseline.fit(
        hasher.transform(train_df).withColumn("label", label.cast("double"))
    )
    assert fitted.summary.totalIterations < baseline.summary.totalIterations / 2
    assert np.allclose(
        fitted.coefficients.toArray(), baseline.coefficients.toArray(), atol=2e-3
    )
    losses = [model.summary.objectiveHistory[-1] for model in (fitted, baseline)]
    assert losses[0] == pytest.approx(losses[1], rel=1e-5)


def test_photo_habits(spark, crawl_dir):
    result_df = queries.cluster_photo_habits(spark, crawl_dir)
    features_sql = f"""SELECT id, photo_count, list_max(photos) - first_photo AS span_s,
        burst_count / photo_count AS burst_ratio FROM {newest()} WHERE photo_count > 0"""
    assert_matches_sql(result_df.drop("cluster_no"), crawl_dir, features_sql)

    pdf = result_df.toPandas()
    points = np.c_[
        np.log(pdf.photo_count), pdf.burst_ratio, np.log1p(pdf.span_s / 86400)
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = pdf.cluster_no.to_numpy()
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.2 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "albums, clusters", [([[1]] * 4, 1), ([[1], [7], [1, 10**6], [None]], 2)]
)
def test_fewer_distinct_points_than_clusters(spark, albums, clusters):
    users_df = make_df(
        spark, [user(n, photos=a) for n, a in enumerate(albums)], STORED_PROFILE
    )
    assert len(set(column(photo_habit_clusters(users_df), "cluster_no"))) == clusters
