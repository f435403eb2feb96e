"""Column profiling and type inference for CSV exports, based on a full scan of every file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import csv_text
from tillstar.ingest.exports import split_exports
from tillstar.schemas import BIGINT


def profile_columns(exports: DataFrame) -> DataFrame:
    """Infer the narrowest type of each dataset column and count its non-empty and empty values.

    ``zero_padded`` counts values that would lose leading zeros as numbers, such as postal codes.
    Records whose field count does not match the header are excluded.
    """
    named_fields = F.when(
        F.size("fields") == F.size("header"), F.arrays_zip("header", "fields")
    )
    fields = (
        split_exports(exports)
        .select(
            "dataset", "header", F.posexplode("records").alias("record_no", "record")
        )
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select("dataset", "record_no", F.inline(named_fields))
        .toDF("dataset", "record_no", "column_name", "field")
    )
    text = F.col("text")
    is_header = F.col("record_no") == 0
    counts = (
        fields.withColumn("text", F.when(~is_header, csv_text.unquote(F.col("field"))))
        .groupBy("dataset", "column_name")
        .agg(
            F.count_if(is_header).alias("files"),
            F.count_if(text != "").alias("filled"),
            F.count_if(text == "").alias("missing"),
            F.count_if(csv_text.is_zero_padded(text)).alias("zero_padded"),
            F.count(csv_text.parse_integer(text, BIGINT)).alias("integers"),
            F.count_if(csv_text.is_number(text)).alias("numbers"),
        )
    )
    non_empty_count = F.col("filled")
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(F.col("integers") == non_empty_count, "bigint")
        .when(F.col("numbers") == non_empty_count, "double")
        .otherwise("string")
    )
    return counts.select(
        "dataset",
        "column_name",
        inferred_type.alias("inferred_type"),
        "files",
        "filled",
        "missing",
        "zero_padded",
    )
