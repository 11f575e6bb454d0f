"""Named queries for the models."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.models.countries import predict_countries
from rollcall.models.habits import photo_habit_clusters
from rollcall.models.scores import ban_risk_scores, dormancy_scores
from rollcall.sources.tables import CRAWL_END, Tables


def learn_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each live account's dormancy probability, even if its last-seen time is unknown."""
    return dormancy_scores(Tables(spark, data_dir).users, CRAWL_END)


def learn_ban_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each non-deleted account by its similarity to banned accounts."""
    return ban_risk_scores(Tables(spark, data_dir).users)


def learn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for every named account, so location reports can cover those without one."""
    return predict_countries(Tables(spark, data_dir).users)


def cluster_photo_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign accounts to five clusters by photo upload behaviour."""
    return photo_habit_clusters(Tables(spark, data_dir).users)
