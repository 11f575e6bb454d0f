"""Predict an account's country from its names."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, desc, lit

from rollcall.functions.accounts import null_if_placeholder
from rollcall.models.features import as_tokens, as_values, is_held_out, name_features
from rollcall.operators.latest import get_latest_per_account
from rollcall.sources.storage import materialize

# Feature hashing fixes the number of weights per country, regardless of the number of names.
_NUM_FEATURES = 1 << 16

# Use a small pseudo-count because most hashed features never occur for a given country.
_SMOOTHING = 0.05


def _get_countries_by_frequency(training_df: DataFrame) -> list[int]:
    """Return the country IDs in the training data, most frequent first."""
    counts_df = (
        training_df.groupBy("country_id").count().orderBy(desc("count"), "country_id")
    )
    return [row.country_id for row in counts_df.collect()]


def predict_countries(users_df: DataFrame) -> DataFrame:
    """Compute ``predicted_country_id`` for each account with a name, using one-pass naive Bayes.

    The prediction is null only if no account outside the holdout set has a country.
    """
    features = name_features()
    any_name = coalesce(
        null_if_placeholder(col("first_name")), null_if_placeholder(col("last_name"))
    )
    latest_df = get_latest_per_account(
        users_df,
        as_values(features),
        any_name.isNotNull().alias("named"),
        col("country.id").alias("country_id"),
    )
    accounts_df = materialize(latest_df.where("named"), "features")
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    )
    accounts_df = hashing_tf.transform(
        accounts_df.select("id", is_held_out(), "country_id", as_tokens(features))
    )
    training_df = accounts_df.where(~col("held_out") & col("country_id").isNotNull())

    predicted = lit(None).cast("int")
    if countries := _get_countries_by_frequency(training_df):
        classes = lit(countries)
        label = array_position(classes, col("country_id")) - 1
        labelled_df = training_df.withColumn("label", label)
        accounts_df = (
            NaiveBayes(smoothing=_SMOOTHING).fit(labelled_df).transform(accounts_df)
        )
        predicted = classes[col("prediction").cast("int")]
    return accounts_df.select(
        "id", "held_out", "country_id", predicted.alias("predicted_country_id")
    )
