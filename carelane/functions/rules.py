"""Column expressions for business rules: flags, labels, buckets and exact percentages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def to_column(expression: Expression) -> Column:
    """Convert a column name or SQL expression to a ``Column``."""
    return F.expr(expression) if isinstance(expression, str) else expression


def flag(condition: Expression) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(to_column(condition), 1).otherwise(0)


def only_if(condition: Expression, value: Expression) -> Column:
    """Return the value if the condition is true, otherwise null, which aggregates ignore."""
    return F.when(to_column(condition), to_column(value))


def classify(rules: Mapping[str | int, Expression], default: str | int) -> Column:
    """Return the first matching rule's label, or ``default``. Null conditions do not match."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(to_column(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(to_column(condition), label)
    return case_expr.otherwise(default)


def bucketize(
    value: Expression, upper_bounds: Mapping[str, int | Column], default: str
) -> Column:
    """Return the label of the first bucket whose upper bound is at least ``value``.

    Nulls and values above every bound get ``default``.
    """
    value_col = to_column(value)
    return classify(
        {label: value_col <= bound for label, bound in upper_bounds.items()}, default
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide numbers or intervals, truncating the quotient toward zero."""
    return F.call_function("div", dividend, divisor)


def percentage(part: Expression, total: Expression) -> Column:
    """Return ``100 * part / total`` to one decimal place, rounding half away from zero.

    Both inputs must be integers and ``total`` must be positive. Uses exact arithmetic because
    binary floating point would round 23/80 to 28.7 rather than 28.8.
    """
    numerator = to_column(part).cast("decimal(28,0)")
    denominator = to_column(total).cast("decimal(28,0)")
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    return integer_divide(numerator * 2000 + rounding_offset, denominator * 2) / 10
