"""Star schema query layer for reports: facts joined to the requested dimension attributes.

Spark has no foreign key constraints, so it cannot eliminate a join whose columns are unused. A star
therefore takes the requested attributes up front and performs only the required joins. Every report
runs on either :class:`LoadedStar` (warehouse tables) or :class:`RawStar` (raw input tables).
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import DATE_ATTRIBUTES, month_key
from tillstar.operators.frames import get_max_row_per_key, get_task_count
from tillstar.operators.joins import (
    broadcast_if_small,
    filter_matching_keys,
    salt_bucket_count,
    lookup_join,
    make_cached_hot_key_finder,
)
from tillstar.schemas import (
    ARTICLE,
    CALENDAR,
    CHANNEL,
    CHANNELS,
    CUSTOMER,
    FACT_TABLE,
    Dimension,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import RawTables, read_raw_tables
from tillstar.warehouse.dimensions import channel_name, build_calendar_for_transactions
from tillstar.warehouse.facts import Tables, is_complete
from tillstar.warehouse.filters import Filters, matches_all_filters

ATTRIBUTES = (
    *DATE_ATTRIBUTES,
    *CHANNEL.schema.names,
    *ARTICLE.schema.names,
    *CUSTOMER.schema.names,
    "price",
    "quantity",
)
# Target purchases per task when partitioning by buyer ahead of a step that multiplies rows.
PURCHASES_PER_TASK = 200_000


class Star(ABC):
    """Base class for querying facts joined to their dimensions."""

    def __init__(self) -> None:
        self._find_hot = make_cached_hot_key_finder()

    def facts(self, *columns: str, where: Filters | None = None) -> DataFrame:
        """Return the requested attributes of each fact that matches the filters."""
        where = _validate_attributes_and_filters(columns, where)
        return self._joined((CUSTOMER, ARTICLE), columns, where).select(*columns)

    def facts_by_buyer(self, *columns: str) -> DataFrame:
        """Return all facts with the requested attributes, partitioned by ``buyer`` and ``lane``.

        ``lane`` is a salt. It is 0 except for hot buyers, whose facts span several salt buckets.
        """
        where = _validate_attributes_and_filters(columns, None)
        purchases = self._purchases(columns, where)
        key_cols = [CUSTOMER.key]
        num_buckets = salt_bucket_count(
            key_cols, self._find_hot(purchases.select(*key_cols), key_cols)
        )
        salts = F.when(num_buckets > 1, F.sequence(F.lit(1), num_buckets)).otherwise(
            F.array(F.lit(0))
        )
        salt = F.when(
            num_buckets > 1, F.spark_partition_id() % num_buckets + 1
        ).otherwise(0)
        facts = self._dealt(
            purchases.withColumn("lane", salt), columns, salts, purchases
        )
        return facts.select("buyer", "lane", *dict.fromkeys(columns))

    def totals(self, *group_by: str, where: Filters | None = None) -> DataFrame:
        """Compute ``total_sales`` and ``units`` per group for the facts that match the filters."""
        return self.aggregate(
            group_by, where, total_sales=(F.sum, "price"), units=(F.sum, "quantity")
        )

    def aggregate(
        self,
        group_by: Sequence[str],
        where: Filters | None = None,
        **measures: tuple[Callable[..., Column], *tuple[str, ...]],
    ) -> DataFrame:
        """Aggregate the filtered facts. Each measure is ``(aggregate function, *attributes)``."""
        input_cols = [
            attribute
            for _, *attributes in measures.values()
            for attribute in attributes
        ]
        where = _validate_attributes_and_filters([*group_by, *input_cols], where)
        agg_exprs = [
            agg_func(*agg_cols).alias(name)
            for name, (agg_func, *agg_cols) in measures.items()
        ]
        # Formatting a date costs more than truncating it, so format after aggregation.
        grain = list(
            dict.fromkeys(
                "month_start" if name == "month_key" else name for name in group_by
            )
        )

        key_grouped_dims = [
            d
            for d in (CUSTOMER, ARTICLE)
            if d.key in group_by or d.business_key in group_by
        ]
        if len(key_grouped_dims) == 1 and not any(
            name in key_grouped_dims[0].columns.names for name in input_cols
        ):
            # Aggregate before the join so that even a hot customer or article has few rows to join.
            deferred_dim = key_grouped_dims[0]
            df = self._joined(
                [ARTICLE if deferred_dim is CUSTOMER else CUSTOMER],
                grain + input_cols,
                where,
            )
            other_group_cols = [
                name for name in grain if name not in deferred_dim.schema.names
            ]
            agg_df = df.groupBy(deferred_dim.key, *other_group_cols).agg(*agg_exprs)
            agg_df = self._attach(agg_df, deferred_dim, grain, where, probe=None)
        else:
            df = self._joined((CUSTOMER, ARTICLE), grain + input_cols, where)
            agg_df = df.groupBy(*grain).agg(*agg_exprs)
        if "month_key" in group_by:
            agg_df = agg_df.withColumn("month_key", month_key(F.col("month_start")))
        return agg_df.select(*dict.fromkeys(group_by), *measures)

    def latest_day(self) -> date | None:
        """Return the latest fact date, if any. Usually only one day's rows need to be joined."""
        candidate_date = (
            self._purchases(["full_date"], {}).agg(F.max("full_date")).first()[0]
        )
        for where in ({"full_date": candidate_date}, {}):
            if day := self.aggregate([], where, day=(F.max, "full_date")).first().day:
                return day
        return None

    @abstractmethod
    def buyer_tasks(self) -> int:
        """Return the partition count for a step that generates many rows per buyer.

        Adaptive query execution sizes tasks by input bytes and does not account for this fan-out.
        """

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def register(self) -> DataFrame:
        """Return all customers, including those without purchases. Ids may be duplicated."""

    @abstractmethod
    def _purchases(self, columns: Sequence[str], where: Filters) -> DataFrame:
        """Return purchases with keys, price, and date and channel attributes, filtered on those."""

    @abstractmethod
    def _members(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        """Return a dimension's key and ``columns``, or None if no lookup or key check is needed."""

    def _dealt(
        self, df: DataFrame, columns: Sequence[str], salts: Column, probe: DataFrame
    ) -> DataFrame:
        """Join the article and customer dimensions and repartition by buyer and salt.

        ``salts`` is the array of salt values for each customer.
        """
        num_partitions = self.buyer_tasks()
        partition_cols = [CUSTOMER.key, "lane"]
        df = self._attach(df, ARTICLE, columns, {}, probe).repartition(
            num_partitions, *partition_cols
        )
        dim_df = self._members(
            CUSTOMER, [name for name in CUSTOMER.columns.names if name in columns]
        )
        if dim_df is not None:
            salted_df = dim_df.withColumn("lane", F.explode(salts)).repartition(
                num_partitions, *partition_cols
            )
            df = df.join(salted_df, partition_cols)
        return df.withColumn("buyer", F.col(CUSTOMER.key))

    def _joined(
        self, dimensions: Sequence[Dimension], columns: Sequence[str], where: Filters
    ) -> DataFrame:
        df = purchases = self._purchases([*columns, *where], where)
        if CUSTOMER.business_key in columns:
            # Join customers last to keep their long ids out of the other joins' shuffles.
            dimensions = sorted(dimensions, key=lambda dimension: dimension is CUSTOMER)
        for dimension in dimensions:
            df = self._attach(df, dimension, columns, where, probe=purchases)
        return df

    def _attach(
        self,
        df: DataFrame,
        dimension: Dimension,
        columns: Sequence[str],
        where: Filters,
        probe: DataFrame | None,
    ) -> DataFrame:
        """Join one dimension, using ``probe`` to detect hot keys. If it is None, assume no skew."""
        dim_cols = [
            name for name in dimension.columns.names if name in columns or name in where
        ]
        dim_df = self._members(dimension, dim_cols)
        if dim_df is None:
            return df
        if not dim_cols and probe is not None:
            return filter_matching_keys(
                df, dim_df, dimension.key, probe, self._find_hot
            )
        dim_df = dim_df.where(
            matches_all_filters({name: F.col(name) for name in dim_cols}, where)
        )
        how = "inner" if dim_cols else "semi"
        skew_options = {
            "probe": probe,
            "balanced": probe is None,
            "find_hot": self._find_hot,
        }
        return lookup_join(df, dim_df, dimension.key, how=how, **skew_options)


class RawStar(Star):
    """A star schema view over the raw tables that requires no warehouse load.

    Business keys are used in place of surrogate keys, which avoids sorting the dimensions.
    """

    def __init__(self, raw: RawTables):
        super().__init__()
        self.raw = raw

    def buyer_tasks(self) -> int:
        return get_task_count(self.raw.transactions, PURCHASES_PER_TASK)

    def calendar(self) -> DataFrame:
        return build_calendar_for_transactions(self.raw.transactions)

    def register(self) -> DataFrame:
        return self.raw.customers

    def _purchases(self, columns: Sequence[str], where: Filters) -> DataFrame:
        day = F.col("t_dat")
        channel = F.col("sales_channel_id")
        attributes = {
            name: DATE_ATTRIBUTES[name](day)
            for name in columns
            if name in DATE_ATTRIBUTES
        }
        attributes.update(
            channel_key=channel,
            sales_channel_id=channel,
            article_key=F.col("article_id"),
            customer_key=F.col("customer_id"),
            price=F.col("price"),
            quantity=F.lit(1),
        )
        filtered_df = self.raw.transactions.where(
            is_complete() & matches_all_filters(attributes, where)
        )
        if "channel_name" in columns:
            attributes["channel_name"] = channel_name(channel)
            # Constant folding reduces these name checks to a code filter that is pushed to the scan.
            channel_predicates = (
                (channel == code)
                & matches_all_filters({"channel_name": F.lit(name)}, where)
                for code, name in CHANNELS.items()
            )
            filtered_df = filtered_df.where(reduce(or_, channel_predicates))
        return filtered_df.select(
            *(column.alias(name) for name, column in attributes.items())
        )

    def _attach(
        self,
        df: DataFrame,
        dimension: Dimension,
        columns: Sequence[str],
        where: Filters,
        probe: DataFrame | None,
    ) -> DataFrame:
        business_key = dimension.business_key
        if business_key not in columns or business_key in where:
            return super()._attach(df, dimension, columns, where, probe)
        # The join key is already the business key; an existence check is cheaper than fetching it.
        other_cols = [name for name in columns if name != business_key]
        matched_df = super()._attach(df, dimension, other_cols, where, probe)
        return matched_df.withColumn(business_key, F.col(dimension.key))

    def _members(self, dimension: Dimension, columns: Sequence[str]) -> DataFrame:
        source_df = self.raw.articles if dimension is ARTICLE else self.raw.customers
        # Deduplication compares left to right, so columns after the last requested can be pruned.
        dim_cols = dimension.columns.names
        dedup_cols = dim_cols[: max(map(dim_cols.index, columns), default=0) + 1]
        dim_df = source_df.select(*dedup_cols)
        if len(dedup_cols) > 1:
            dim_df = get_max_row_per_key(dim_df, dimension.business_key)
        elif columns:
            dim_df = dim_df.distinct()
        return dim_df.select(
            F.col(dimension.business_key).alias(dimension.key), *columns
        )

    def _dealt(
        self, df: DataFrame, columns: Sequence[str], salts: Column, probe: DataFrame
    ) -> DataFrame:
        # Replace the long customer id with a numeric id to keep it out of later shuffles.
        required_cols = (CUSTOMER.business_key, *columns)
        dim_df = self._members(
            CUSTOMER, [name for name in CUSTOMER.columns.names if name in required_cols]
        )
        selected_cols = [
            name for name in dim_df.columns if name in (CUSTOMER.key, *columns)
        ]
        buyers = materialize(
            dim_df.select(
                *selected_cols, F.monotonically_increasing_id().alias("buyer")
            )
        )
        df = lookup_join(df, buyers, CUSTOMER.key, probe=probe, find_hot=self._find_hot)
        df = self._attach(df, ARTICLE, columns, {}, probe)
        return df.repartition(self.buyer_tasks(), "buyer", "lane")


class LoadedStar(Star):
    """A star schema over the five warehouse tables, whose load guarantees referential integrity."""

    def __init__(self, tables: Tables):
        super().__init__()
        self.tables = tables

    def buyer_tasks(self) -> int:
        return get_task_count(self.tables[FACT_TABLE], PURCHASES_PER_TASK)

    def calendar(self) -> DataFrame:
        return self.tables[CALENDAR.table]

    def register(self) -> DataFrame:
        return self.tables[CUSTOMER.table]

    def _purchases(self, columns: Sequence[str], where: Filters) -> DataFrame:
        fact_attributes = {
            name: F.col(name)
            for name in (ARTICLE.key, CUSTOMER.key, "price", "quantity")
        }
        df = self.tables[FACT_TABLE].where(matches_all_filters(fact_attributes, where))
        if any(name in DATE_ATTRIBUTES for name in columns):
            # Joining on the month as well lets Spark prune the partitions of unselected months.
            join_keys = ["date_key", "month_key"]
            attributes = {
                name: DATE_ATTRIBUTES[name](F.col("full_date"))
                for name in (*join_keys, *columns)
                if name in DATE_ATTRIBUTES
            }
            dates = self.calendar().where(matches_all_filters(attributes, where))
            dates = dates.select(
                *(column.alias(name) for name, column in attributes.items())
            )
            df = df.join(broadcast_if_small(dates), join_keys)
        if any(name in CHANNEL.schema.names for name in columns):
            attributes = {name: F.col(name) for name in CHANNEL.schema.names}
            channels = self.tables[CHANNEL.table].where(
                matches_all_filters(attributes, where)
            )
            df = df.join(F.broadcast(channels), CHANNEL.key)
        return df

    def _members(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        return (
            self.tables[dimension.table].select(dimension.key, *columns)
            if columns
            else None
        )


def open_star(spark: SparkSession, data_dir: str) -> RawStar:
    """Create a :class:`RawStar` over the three raw tables in a data directory."""
    return RawStar(read_raw_tables(spark, data_dir))


def _validate_attributes_and_filters(
    columns: Sequence[str], where: Filters | None
) -> Filters:
    where = where or {}
    unknown = [name for name in (*columns, *where) if name not in ATTRIBUTES]
    if unknown:
        raise ValueError(
            f"unknown attributes {unknown}; choose from {', '.join(ATTRIBUTES)}"
        )
    return where
