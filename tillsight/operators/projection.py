"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add the expressions as new columns, evaluating each once per row however often it is referenced.

    Predicate pushdown inlines a projection's expressions into the filter, which would run every regex
    several times. Filters on a generator's output cannot be pushed down, so one is used as a barrier.
    """
    return df.withColumns(exprs).select(*df.columns, inline(array(struct(*exprs))))
