"""Weekly demand forecasts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.models.features import latest_day
from tillstar.operators.series import fill_gaps
from tillstar.warehouse.filters import Between
from tillstar.warehouse.star import Star

WEEKS_PER_YEAR = 52
# Weights for the five-week moving average centred on the same week a year earlier.
SMOOTHING_WEIGHTS = (1, 2, 3, 2, 1)
# Number of weeks used to measure year-over-year growth.
TREND_WEEKS = 13
# Number of weeks in the recent mean, the fallback when last year's data is sparse.
RECENT_WEEKS = 8
# With this many units in last year's trend weeks, the seasonal forecast gets half the weight.
SHRINKAGE_UNITS = 30


def weekly_forecast(
    star: Star,
    attribute: str = "product_group_name",
    weeks: int = 8,
    backtest: bool = True,
) -> DataFrame:
    """Forecast units per attribute value for the ``weeks`` after the last complete ISO week.

    The forecast is last year's smoothed series scaled by recent year-over-year growth, blended
    with the recent mean for low-volume or new groups. A backtest instead forecasts the last
    complete weeks using only earlier facts, and adds ``actual_units`` for comparison.
    """
    radius = len(SMOOTHING_WEIGHTS) // 2
    if not 0 < weeks <= WEEKS_PER_YEAR - radius:
        raise ValueError(
            f"can forecast 1 to {WEEKS_PER_YEAR - radius} weeks, not {weeks}"
        )
    latest_date = latest_day(star)
    last_sunday = latest_date - timedelta(latest_date.isoweekday() % 7)
    start = last_sunday + timedelta(days=1, weeks=-weeks if backtest else 0)
    end = start + timedelta(weeks=weeks)

    week, units = F.col("week_start"), F.col("units")
    date_filter = {"full_date": Between(high=last_sunday)}
    sales = star.totals(attribute, "week_start", where=date_filter)
    last_week = F.lit(end - timedelta(weeks=1))
    series = fill_gaps(
        sales.drop("total_sales"), "week_start", "week", [attribute], until=last_week
    )

    window = Window.partitionBy(attribute)

    def lag_one_year(offset: int = 0) -> Column:
        return F.lag(units, WEEKS_PER_YEAR + offset).over(window.orderBy(week))

    def limit_to_lookback(metric: Column, num_weeks: int) -> Column:
        return F.when(
            week.between(start - timedelta(weeks=num_weeks), start - timedelta(1)),
            metric,
        )

    weighted_sum = sum(
        w * F.coalesce(lag_one_year(i - radius), F.lit(0))
        for i, w in enumerate(SMOOTHING_WEIGHTS)
    )
    series = series.withColumns(
        {"year_ago": lag_one_year(), "curve": weighted_sum / sum(SMOOTHING_WEIGHTS)}
    )
    comparable_units = F.when(F.col("year_ago").isNotNull(), units)
    series = series.withColumns(
        {
            "recent_mean": F.avg(limit_to_lookback(units, RECENT_WEEKS)).over(window),
            "now": F.sum(limit_to_lookback(comparable_units, TREND_WEEKS)).over(window),
            "then": F.sum(limit_to_lookback(F.col("year_ago"), TREND_WEEKS)).over(
                window
            ),
        }
    ).fillna(0, ["now", "then"])
    # Weighted average of `curve * now / then` (weight `then`) and the recent mean (fixed weight).
    forecast = (
        F.col("curve") * F.col("now") + F.col("recent_mean") * SHRINKAGE_UNITS
    ) / (F.col("then") + SHRINKAGE_UNITS)
    actual_columns = [units.alias("actual_units")] if backtest else []
    return series.where((week >= start) & F.col("recent_mean").isNotNull()).select(
        attribute, week, *actual_columns, forecast.alias("forecast_units")
    )
