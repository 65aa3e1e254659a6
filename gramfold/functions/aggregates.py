"""Helpers for writing aggregates as SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return aliased_exprs(**{column: f"sum({column})" for column in columns})


def scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
    """Return a global aggregate over ``df`` as a scalar subquery."""
    return df.selectExpr(agg_expr).scalar()
