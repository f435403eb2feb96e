"""Column expressions for prices and monetary totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(10, 2)
PRICE_TOTAL_TYPE = DecimalType(20, 2)

# Floating-point sums vary slightly with the order of addition, so totals are rounded to this
# many decimal places for ranking and comparison.
COMPARISON_SCALE = 4


def is_finite(amount: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (amount > float("-inf")) & (amount < float("inf"))


def finite_sum(amount: Column) -> Column:
    """Sum the finite values, returning null if there are none."""
    return F.sum(F.when(is_finite(amount), amount))


def to_decimal_price(price: Column) -> Column:
    """Cast a price to ``decimal(10, 2)``, returning null if it does not fit.

    Spark rounds the string representation, with ties away from zero, so 1.005 becomes 1.01.
    """
    return price.try_cast(PRICE_TYPE)


def round_for_comparison(total: Column) -> Column:
    """Round off floating-point error so that equivalent totals compare equal."""
    return F.round(total, COMPARISON_SCALE)
