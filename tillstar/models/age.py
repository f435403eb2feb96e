"""Estimate buyers' ages from their purchases, to impute missing or implausible values."""

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.features import build_buyer_profiles
from tillstar.operators.frames import run_concurrently, union_all
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star

YOUNGEST, OLDEST = 16, 99
# Smoothing term added to each buyer's total units when computing shares, so that a single
# purchase affects an estimate less than a long history does.
PRIOR_UNITS = 2


def estimate_ages(
    star: Star, attribute: str = "product_type_no", num_folds: int = 4
) -> DataFrame:
    """Return each buyer's ``stated_age`` (null if missing or implausible) and ``estimated_age``.

    Fits a ridge regression on the mix of articles bought. Predictions are out-of-fold, so a
    buyer's own age never leaks into their estimate.
    """
    buyers = materialize(
        build_buyer_profiles(star, attribute, ["age"], PRIOR_UNITS).select(
            "customer_id",
            F.when(F.col("age").between(YOUNGEST, OLDEST), F.col("age")).alias(
                "stated_age"
            ),
            "features",
            F.pmod(F.xxhash64("customer_id"), num_folds).alias("fold"),
        )
    )
    estimates = run_concurrently(
        buyers.sparkSession,
        *(partial(_estimate_fold, buyers, fold) for fold in range(num_folds))
    )
    clamped_age = F.least(F.greatest("prediction", F.lit(YOUNGEST)), F.lit(OLDEST))
    return union_all(estimates).select(
        "customer_id", "stated_age", clamped_age.alias("estimated_age")
    )


def _estimate_fold(buyers: DataFrame, fold: int) -> DataFrame:
    held_out = buyers.where(F.col("fold") == fold)
    training = buyers.where((F.col("fold") != fold) & F.col("stated_age").isNotNull())
    if training.isEmpty():
        return held_out.withColumn("prediction", F.lit((YOUNGEST + OLDEST) / 2))
    regression = LinearRegression(labelCol="stated_age", regParam=1.0)
    return regression.fit(training).transform(held_out)
