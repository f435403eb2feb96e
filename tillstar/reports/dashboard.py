"""The summary table shared by all dashboard pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.reports.customers import age_band
from tillstar.reports.measures import aggregate_grouping_sets
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import store
from tillstar.warehouse.star import Star

# Maps each breakdown to its source attribute.
BREAKDOWNS = {
    "month": "month_key",
    "channel": "channel_name",
    "product_group": "product_group_name",
    "colour": "colour_group_name",
    "garment_group": "garment_group_name",
    "age_band": "age",
}


def dashboard_summary(star: Star) -> DataFrame:
    """Return base measures and exact buyer counts per ``BREAKDOWNS`` label, and for ``all``."""

    def build_group_key(breakdown: str, label: Column) -> Column:
        return F.struct(
            F.lit(breakdown).alias("breakdown"), label.cast("string").alias("label")
        )

    labels = {breakdown: F.col(name) for breakdown, name in BREAKDOWNS.items()}
    labels |= {"age_band": age_band(F.col("age")), "all": F.lit("all")}
    group_keys = [
        build_group_key(breakdown, label) for breakdown, label in labels.items()
    ]
    return aggregate_grouping_sets(star, list(BREAKDOWNS.values()), group_keys)


def refresh_dashboard(star: Star, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the summary, only after it is fully materialized."""
    summary_df = dashboard_summary(star)
    with scratch_scope(summary_df.sparkSession):
        return store(materialize(summary_df), path)
