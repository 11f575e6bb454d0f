"""Logistic regression scores for account dormancy and ban risk."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, coalesce, col, count, count_if, lit

from rollcall.functions.accounts import is_banned, is_idle
from rollcall.functions.photos import sorted_times
from rollcall.models.features import (
    Features,
    as_tokens,
    as_values,
    is_held_out,
    name_features,
    photo_features,
    location_features,
    privacy_features,
)
from rollcall.operators.latest import get_latest_per_account
from rollcall.sources.storage import materialize

# Number of feature hashing buckets, independent of the table size.
_NUM_FEATURES = 1 << 16

# L2 penalty, in units of accounts: a value needs about a hundred occurrences for its coefficient
# to reach half of the unregularized estimate. This prevents overfitting to rare names.
_L2_PENALTY = 20.0

# Training stops when the loss changes by less than this tolerance, not at an iteration limit.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = (1 << 31) - 1

# Summation order is nondeterministic, so further digits would vary between runs.
_SCORE_DIGITS = 6

# Training sets smaller than this converge fast enough without ``_build_scaling_row``.
_SCALED_FROM = 100_000
_SCALING_VALUE = float(1 << 30)


def _build_hashing_tf() -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES)


def _build_scaling_row(labelled: DataFrame) -> DataFrame:
    """Build a synthetic row that preconditions the optimizer without changing the solution.

    Spark scales each feature by its standard deviation. For a rare value, the penalty adds far
    more curvature than that scale accounts for, so the step size shrinks as the table grows. This
    row inflates every feature's variance by a pseudo-count equivalent to the penalty. Variance is
    quadratic in a value and the loss only linear, so huge values at a tiny weight add negligible loss.
    """
    positive_rate = labelled.agg(avg("target")).first()[0]
    pseudo_count = _L2_PENALTY / (positive_rate * (1 - positive_rate))
    return labelled.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(col("id") + _SCALING_VALUE, _NUM_FEATURES)).alias(
            "features"
        ),
        lit(0.0).alias("target"),
        lit(pseudo_count / _SCALING_VALUE**2).alias("weight"),
    )


def _train(training: DataFrame, num_samples: int) -> PipelineModel:
    """Fit a model that predicts ``label`` from ``features``, hashed from ``tokens`` if missing."""
    hashing_stages = [] if "features" in training.columns else [_build_hashing_tf()]
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        rawPredictionCol="",
        regParam=_L2_PENALTY / num_samples,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    target = col("label").cast("double").alias("target")
    weight = lit(1.0).alias("weight")
    labelled = (
        PipelineModel(hashing_stages)
        .transform(training)
        .select("features", target, weight)
    )
    if num_samples >= _SCALED_FROM:
        labelled = labelled.unionByName(_build_scaling_row(labelled))
    return PipelineModel([*hashing_stages, regression.fit(labelled)])


def _train_and_score(
    users: DataFrame, features: Features, eligible: Column, label: Column
) -> DataFrame:
    """Train on labelled eligible accounts outside the holdout set, then score all eligible ones."""
    latest = get_latest_per_account(
        users.withColumn("times", sorted_times(col("photos"))),
        as_values(features),
        eligible.alias("eligible"),
        label.alias("label"),
    )
    tokenized = latest.where("eligible").select(
        "id", is_held_out(), "label", as_tokens(features)
    )
    # Hashing costs more than reading its output, which training scans twice and scoring once more.
    accounts = materialize(
        _build_hashing_tf().transform(tokenized).drop("tokens"), "features"
    )
    training = accounts.where(~col("held_out") & col("label").isNotNull())
    num_samples, num_positive = training.agg(count(lit(1)), count_if("label")).first()

    if num_positive in (0, num_samples):
        score = lit((num_positive + 1) / (num_samples + 2))
    else:
        accounts = _train(training, num_samples).transform(accounts)
        score = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return accounts.select("id", "held_out", "label", score.alias("score"))


def _public_features() -> Features:
    return {**location_features(), **name_features(), **photo_features(col("times"))}


def dormancy_scores(users: DataFrame, now: int) -> DataFrame:
    """Predict the probability that each live account is idle.

    The model is trained on accounts with a known last-seen time. The rule-based classification
    treats all other accounts as active; this score distinguishes between them.
    """
    features = {**_public_features(), **privacy_features()}
    is_live = col("deactivated").isNull()
    return _train_and_score(
        users, features, is_live, is_idle(col("last_seen.time"), now)
    )


def ban_risk_scores(users: DataFrame) -> DataFrame:
    """Score each non-deleted account by its similarity to banned accounts.

    A ban hides the last-seen time and the privacy flags, so they are excluded to avoid
    label leakage.
    """
    banned = is_banned(col("deactivated"))
    not_deleted = coalesce(banned, lit(True))
    return _train_and_score(
        users, _public_features(), not_deleted, coalesce(banned, lit(False))
    )
