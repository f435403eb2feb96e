"""Feature engineering shared by several models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.schemas import struct
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star


def latest_day(star: Star) -> date:
    """Return the latest fact date. The fallback is arbitrary, as models are empty without facts."""
    return star.latest_day() or date(1970, 1, 1)


def token(attribute: str) -> Column:
    """Encode an attribute as a non-null string, for use as a null-safe join key."""
    return F.concat_ws("=", F.lit(""), F.col(attribute).cast("string"))


def build_buyer_profiles(
    star: Star, attribute: str, extra_columns: Sequence[str] = (), prior_units: int = 0
) -> DataFrame:
    """Return one row per buyer with their total ``units`` and ``shares`` per :func:`token`.

    ``features`` holds the same shares as a sparse vector, with one dimension per attribute value
    purchased by any buyer. Shares are smoothed by adding ``prior_units`` to the denominator.
    ``extra_columns`` lists additional customer attributes to return.
    """
    purchases = star.totals("customer_id", *extra_columns, attribute).withColumn(
        "token", token(attribute)
    )
    purchases = materialize(
        purchases.select("customer_id", *extra_columns, "token", "units")
    )
    feature_index = add_row_numbers(
        purchases.select("token").distinct(), ["token"], "axis"
    )
    entries = F.sort_array(F.collect_list(F.struct("axis", "token", "units")))
    buyers = (
        lookup_join(purchases, feature_index, "token")
        .repartition("customer_id")
        .groupBy("customer_id", *extra_columns)
        .agg(*sum_columns("units"), entries.alias("parts"))
    )
    shares = F.transform(
        "parts.units", lambda count: count / (F.col("units") + prior_units)
    )
    indices = F.transform("parts.axis", lambda index: index - 1)
    return materialize(
        buyers.select(
            "customer_id",
            *extra_columns,
            "units",
            F.map_from_arrays("parts.token", shares).alias("shares"),
            _sparse_vector(feature_index.count(), indices, shares).alias("features"),
        )
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON. Spark has no built-in for it, and this avoids a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(field.alias(name) for name, field in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), struct(vector=VectorUDT())
    ).vector
