"""End-to-end pipeline from raw CSV files to a SQL report."""

from pyspark.sql import DataFrame

from tillstar.plans.load import load
from tillstar.plans.subset import subset_files
from tillstar.sources.sample_folder import read_sample
from tillstar.warehouse.catalog import Warehouse

MONTHLY_CHANNEL_REPORT = """
    SELECT year, month, channel_name,
           sum(price) AS total_sales,
           sum(quantity) AS units,
           try_divide(sum(price), sum(quantity)) AS avg_price,
           count(DISTINCT customer_key) AS customers
    FROM f_transactions
    JOIN d_date USING (date_key)
    JOIN d_channel USING (channel_key)
    GROUP BY year, month, channel_name
"""


def run_report_from_files(
    input_dir: str,
    sample_dir: str,
    warehouse: Warehouse,
    query: str = MONTHLY_CHANNEL_REPORT,
    multiline_log: bool = False,
) -> DataFrame:
    """Extract the default sample from raw files, load it, and query the five warehouse tables."""
    spark = warehouse.spark
    subset_files(spark, input_dir, sample_dir, multiline_log=multiline_log)
    load(read_sample(spark, sample_dir), warehouse)
    warehouse.register_views()
    return spark.sql(query)
