"""Personalised article recommendations.

An article's score is the customer's affinity for its product group times the article's share of
that group's demand, plus a small popularity term for its share of total demand. The customer's
most recently purchased article in each group is also a repeat-purchase candidate. All signals
are time-decayed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.models.features import latest_day, token
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.warehouse.filters import Between
from tillstar.warehouse.star import Star

# Demand shifts within weeks, whereas customer preferences change slowly.
DEMAND_HALF_LIFE_DAYS = 14
AFFINITY_HALF_LIFE_DAYS = 365
# Minimum weight of a purchase, so lapsed customers still get personalised recommendations.
LONG_TERM_AFFINITY_WEIGHT = 0.25
# Global popularity carries the same weight as this many of a customer's own purchases.
POPULARITY_WEIGHT = 10.0
REPEAT_WEIGHT = 0.05

_GROUP_COLUMN = "product_group_name"


def recommendations(star: Star, top_k: int = 10, holdout_days: int = 0) -> DataFrame:
    """Return each buyer's ``top_k`` articles, holding out the last ``holdout_days`` days.

    Within a product group, scores follow demand for every customer. Scoring only the top articles
    of the customer's groups, the global top articles and their repeat purchases therefore gives
    the same result as scoring the whole catalogue.
    """
    cutoff = latest_day(star) - timedelta(holdout_days)
    group_candidates, global_candidates = _top_candidates(
        _compute_demand(star, cutoff), top_k
    )
    # Repartition by customer once; the windows and the aggregation below reuse this shuffle.
    affinities = _compute_affinities(star, cutoff).repartition(
        star.buyer_tasks(), "customer_id"
    )

    customer_window = Window.partitionBy("customer_id")
    affinity = F.col("taste")
    popular = F.when(
        affinity == F.max(affinity).over(customer_window), global_candidates
    ).otherwise(F.array())
    candidates = lookup_join(affinities, group_candidates, "group").select(
        "customer_id",
        affinity,
        F.concat("offers", popular, F.array("repeat")).alias("offers"),
        # A single group has k candidates at or above this score, so lower scores can be pruned.
        F.coalesce(
            F.max(_score_candidate(F.get("offers", top_k - 1))).over(customer_window),
            F.lit(0),
        ).alias("bar"),
    )
    scores = (
        candidates.withColumn("offer", F.explode("offers"))
        .where(_score_candidate(F.col("offer")) >= F.col("bar"))
        .groupBy("customer_id", F.col("offer.article_id").alias("article_id"))
        # Round to single precision so that summation order cannot change the ranking.
        .agg(F.max(_score_candidate(F.col("offer"))).cast("float").alias("score"))
    )
    list_rank = F.row_number().over(
        customer_window.orderBy(F.desc("score"), "article_id")
    )
    ranked = scores.select("customer_id", list_rank.alias("list_rank"), "article_id")
    return ranked.where(F.col("list_rank") <= top_k)


def _build_candidate(
    base_score: Column, affinity_weight: Column | None = None
) -> Column:
    """Build a candidate struct for ``article_id``, whose score is linear in ``taste``."""
    slope = F.lit(0.0) if affinity_weight is None else affinity_weight
    return F.struct(base_score.alias("base"), slope.alias("per_taste"), "article_id")


def _score_candidate(candidate: Column) -> Column:
    return candidate["base"] + candidate["per_taste"] * F.col("taste")


def _time_decay(date_col: str, cutoff: date, half_life_days: int) -> Column:
    # Clamp to a positive minimum so that very old purchases cannot cause a division by zero.
    return F.greatest(
        F.pow(0.5, F.datediff(F.lit(cutoff), date_col) / half_life_days), F.lit(1e-100)
    )


def _compute_demand(star: Star, cutoff: date) -> DataFrame:
    """Return each sold article with its ``group`` and time-decayed ``demand``."""
    articles = star.aggregate(
        ["article_id", _GROUP_COLUMN],
        {"full_date": Between(high=cutoff)},
        demand=(
            lambda date_col: F.sum(
                _time_decay(date_col, cutoff, DEMAND_HALF_LIFE_DAYS)
            ),
            "full_date",
        ),
    )
    return materialize(
        articles.select("article_id", token(_GROUP_COLUMN).alias("group"), "demand")
    )


def _compute_affinities(star: Star, cutoff: date) -> DataFrame:
    """Return the affinity (``taste``) and ``repeat`` candidate per buyer and ``group``."""

    def purchase_weight(date_col: str) -> Column:
        return F.greatest(
            _time_decay(date_col, cutoff, AFFINITY_HALF_LIFE_DAYS),
            F.lit(LONG_TERM_AFFINITY_WEIGHT),
        )

    def get_latest_article(article_col: str, date_col: str) -> Column:
        # Pack the date into the high bits and a tie-breaking hash into the low bits.
        date_bits = F.shiftleft(F.unix_date(date_col).cast("long"), 40)
        return F.max_by(
            article_col, date_bits + F.shiftrightunsigned(F.xxhash64(article_col), 24)
        )

    affinities = star.aggregate(
        ["customer_id", _GROUP_COLUMN],
        {"full_date": Between(high=cutoff)},
        taste=(lambda date_col: F.sum(purchase_weight(date_col)), "full_date"),
        last_day=(F.max, "full_date"),
        article_id=(get_latest_article, "article_id", "full_date"),
    )
    repeat_candidate = _build_candidate(REPEAT_WEIGHT * purchase_weight("last_day"))
    return affinities.select(
        "customer_id",
        token(_GROUP_COLUMN).alias("group"),
        "taste",
        repeat_candidate.alias("repeat"),
    )


def _top_candidates(articles: DataFrame, top_k: int) -> tuple[DataFrame, Column]:
    """Return the top candidates per ``group`` (``offers``, best first) and across all groups."""
    by_demand = [F.desc("demand"), "article_id"]
    demand = F.col("demand")
    popularity = (
        POPULARITY_WEIGHT * demand / articles.agg(*sum_columns("demand")).first().demand
    )
    group_totals = articles.groupBy("group").agg(F.sum(demand).alias("group_demand"))
    # Spark applies the rank limit within each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("group").orderBy(*by_demand))
    top_articles = articles.withColumn("place", rank).where(F.col("place") <= top_k)
    candidates = F.sort_array(
        F.collect_list(_build_candidate(popularity, demand / F.col("group_demand"))),
        asc=False,
    )
    return (
        materialize(
            top_articles.join(group_totals, "group")
            .groupBy("group")
            .agg(candidates.alias("offers"))
        ),
        articles.orderBy(*by_demand)
        .limit(top_k)
        .agg(F.collect_list(_build_candidate(popularity)))
        .scalar(),
    )
