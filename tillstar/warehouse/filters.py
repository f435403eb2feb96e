"""Dashboard-style filters on star schema attributes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Between:
    """An inclusive range filter. Either bound may be omitted; null never matches."""

    low: Any = None
    high: Any = None


@dataclass(frozen=True)
class Above:
    """A filter for values strictly greater than a bound."""

    bound: Any


# Maps an attribute name to its filter: a value, a list of values or a range. None matches null.
Filters = Mapping[str, Any]


def matches_filter(attribute: Column, criterion: Any) -> Column:
    """Build the predicate for a single filter on an attribute."""
    if isinstance(criterion, Above):
        return attribute > F.lit(criterion.bound)
    if isinstance(criterion, Between):
        condition = attribute.isNotNull()
        if criterion.low is not None:
            condition &= attribute >= F.lit(criterion.low)
        if criterion.high is not None:
            condition &= attribute <= F.lit(criterion.high)
        return condition
    values = (
        list(criterion)
        if isinstance(criterion, (list, tuple, set, frozenset))
        else [criterion]
    )
    condition = attribute.isin([value for value in values if value is not None])
    return condition | attribute.isNull() if None in values else condition


def matches_all_filters(attributes: Mapping[str, Column], where: Filters) -> Column:
    """Combine the filters on the given attributes with AND, ignoring filters on any others."""
    condition = F.lit(True)
    for name, criterion in where.items():
        if name in attributes:
            condition &= matches_filter(attributes[name], criterion)
    return condition
