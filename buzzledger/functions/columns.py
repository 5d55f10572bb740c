"""Helpers that control where and when Spark evaluates an expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, at this point in the plan.

    After ``withColumns``, Spark inlines an expression into every filter that references its column and pushes that
    filter down towards the scan. It does not do this for generator output, so the values are wrapped in a generator.
    """
    return df.select("*", inline(array(struct(*columns.values()))).alias(*columns))


def collect_aggregate_literals(df: DataFrame, *aggregates: str) -> list[Column]:
    """Eagerly compute global aggregates and return them as literals, which a scan can use for file skipping.

    Values are collected as strings, because a Python datetime would be shifted into the session time zone.
    """
    aggregated = df.selectExpr(
        *(f"{aggregate} AS value_{index}" for index, aggregate in enumerate(aggregates))
    )
    string_values = aggregated.selectExpr(
        *(f"string({name})" for name in aggregated.columns)
    ).first()
    return [
        lit(value).cast(field.dataType)
        for value, field in zip(string_values, aggregated.schema)
    ]
