"""Repurchase probability prediction.

A "buy till you die" model (Schmittlein, Morrison and Colombo, 1987) with latent classes. An active
customer's visits follow a Poisson process at the rate of their class, until the customer churns
permanently at an unobserved time. Rates are daily, so the model can be fitted on a full history
of any length and predict the probability of a visit within any horizon.
"""

from collections.abc import Callable
from datetime import timedelta
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.models.features import latest_day
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star


class BuyingModel(NamedTuple):
    """Mixture weight and daily visit rate per class, and the daily churn rate (``leaving``)."""

    shares: tuple[float, ...]
    rates: tuple[float, ...]
    leaving: float


# Visit rates range from once in eight months to once in four days; the mean lifetime is a year.
INITIAL_MODEL = BuyingModel((0.25,) * 4, (1 / 256, 1 / 64, 1 / 16, 1 / 4), 1 / 365)


def repurchase_probabilities(
    star: Star, horizon_days: int = 90, backtest: bool = True, steps: int = 12
) -> DataFrame:
    """Predict each buyer's ``probability`` of repurchasing within ``horizon_days`` of a cutoff.

    The cutoff is the latest fact date. A backtest moves it back by one horizon, excludes later
    facts from fitting and reports the actual outcome in ``bought_again``. Short histories carry
    little information about churn, so using few EM ``steps`` keeps their churn rate near its
    initial value.
    """
    cutoff = latest_day(star) - timedelta(horizon_days if backtest else 0)
    visit_date = F.col("full_date")
    age_days = F.when(visit_date <= cutoff, F.datediff(F.lit(cutoff), visit_date))
    buyers = materialize(
        star.totals("customer_id", "full_date")
        .groupBy("customer_id")
        .agg(
            F.min(age_days).alias("recency_days"),
            (F.max(age_days) - F.min(age_days)).alias("active_days"),
            (F.count(age_days) - 1).alias("repeats"),
            F.bool_or(visit_date > cutoff).alias("bought_again"),
        )
        .where(F.col("repeats") >= 0)
    )
    histories = materialize(
        buyers.groupBy("recency_days", "active_days", "repeats").count()
    )
    model = INITIAL_MODEL
    for _ in range(steps):
        model = _run_em_step(model, histories)

    def repurchase_probability(posterior: Column) -> Column:
        total_rate = posterior.rate + model.leaving
        return (
            posterior.active
            * posterior.rate
            / total_rate
            * -F.expm1(-total_rate * horizon_days)
        )

    label_cols = ["bought_again"] if backtest else []
    probability = _total(_class_posteriors(model), repurchase_probability).alias(
        "probability"
    )
    return buyers.select("customer_id", "recency_days", *label_cols, probability)


def _total(classes: Column, value_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(classes, F.lit(0.0), lambda acc, x: acc + value_fn(x))


def _class_posteriors(model: BuyingModel) -> Column:
    """Return an array of a buyer's posterior estimates, one struct per class.

    ``member`` is the probability of belonging to the class, ``active`` that of also being active,
    and ``days`` the expected number of active days weighted by the membership probability.
    """
    recency = F.col("recency_days")

    def compute_likelihood(params: Column) -> Column:
        rate = params[1]
        total_rate = params[1] + model.leaving
        # Since the last visit, the customer has either stayed active without buying or churned.
        p_active = F.exp(-total_rate * recency)
        p_churned = model.leaving / total_rate * (1 - p_active)
        weighted_extra_days = (
            recency * p_active * rate / total_rate + p_churned / total_rate
        )
        visit_log_likelihood = F.col("repeats") * F.log(rate) - total_rate * F.col(
            "active_days"
        )
        return F.struct(
            rate.alias("rate"),
            (params[0] + visit_log_likelihood + F.log(p_active + p_churned)).alias(
                "log_chance"
            ),
            (p_active / (p_active + p_churned)).alias("active"),
            (F.col("active_days") + weighted_extra_days / (p_active + p_churned)).alias(
                "days"
            ),
        )

    def normalize(likelihoods: Column) -> Column:
        def to_posterior(likelihood: Column) -> Column:
            membership = 1 / _total(
                likelihoods,
                lambda other: F.exp(other.log_chance - likelihood.log_chance),
            )
            weighted_fields = (
                (membership * likelihood[name]).alias(name)
                for name in ("active", "days")
            )
            return F.struct(
                likelihood.rate.alias("rate"),
                membership.alias("member"),
                *weighted_fields,
            )

        return F.transform(likelihoods, to_posterior)

    class_params = F.lit(
        [[log(share), rate] for share, rate in zip(model.shares, model.rates)]
    )
    return F.transform(
        F.array(F.transform(class_params, compute_likelihood)), normalize
    )[0]


def _run_em_step(model: BuyingModel, histories: DataFrame) -> BuyingModel:
    """Run one expectation-maximisation step, with the initial model as a pseudo-observation."""
    buyer_count = F.col("count")
    membership = F.col("member")
    sufficient_stats = (
        membership,
        membership * F.col("repeats"),
        F.col("days"),
        membership - F.col("active"),
    )
    by_class = (
        histories.select(
            "*", F.posexplode(_class_posteriors(model)).alias("number", "kind")
        )
        .select("*", "kind.*")
        .groupBy("number")
        .agg(*(F.sum(buyer_count * stat) for stat in sufficient_stats))
    )
    if not (rows := sorted(by_class.collect())):
        return model
    _, class_sizes, visits, days, churned = zip(*rows)
    return BuyingModel(
        tuple(
            (size + 1) / (sum(class_sizes) + len(class_sizes)) for size in class_sizes
        ),
        tuple(
            (v + 1) / (d + 1 / prior_rate)
            for v, d, prior_rate in zip(visits, days, INITIAL_MODEL.rates)
        ),
        (sum(churned) + 1) / (sum(days) + 1 / INITIAL_MODEL.leaving),
    )
