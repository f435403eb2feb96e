"""Entry points that train and backtest the models on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.age import estimate_ages
from tillstar.models.forecast import weekly_forecast
from tillstar.models.recommend import recommendations
from tillstar.models.repurchase import repurchase_probabilities
from tillstar.models.segments import segment_customers
from tillstar.warehouse.star import open_star


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six segments by the mix of product groups they buy."""
    return segment_customers(open_star(spark, data_dir))


def recommend_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten articles per buyer, holding out the last four weeks for evaluation."""
    return recommendations(open_star(spark, data_dir), holdout_days=28)


def predict_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repurchase probabilities for the last 90 days, alongside actual outcomes."""
    return repurchase_probabilities(open_star(spark, data_dir))


def forecast_weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product group for the last eight weeks."""
    return weekly_forecast(open_star(spark, data_dir))


def estimate_customer_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each buyer's age from their purchases, alongside their stated age if plausible."""
    return estimate_ages(open_star(spark, data_dir))
