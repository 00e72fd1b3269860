"""Estimated counts of frequent values, from Spark's frequent-items sketches.

A sketch keeps a bounded number of counters for a group, however many values
the group has. Spark builds one per task and group and merges them, so a hot
group never lies in one task. As long as a group has fewer distinct values
than counters, its counts are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most counters a sketch can have.
MAX_COUNTERS = 1_000_000


def counters_for(relative_error: float) -> int:
    """Counters that keep every estimate within ``relative_error`` times the number of values.

    A sketch with room for m values errs by at most 3.5 / m of them, and
    fills three quarters of its room with counters.
    """
    return min(MAX_COUNTERS, math.ceil(0.75 * 3.5 / relative_error))


def frequent_values(
    df: DataFrame, value: str, counters: int, group_cols: list[str] | tuple[str, ...] = (), most: int | None = None
) -> DataFrame:
    """``group_cols..., value, est, total``: the ``most`` frequent values (of each group).

    ``total`` is the exact number of non-null values of the group. Values too
    rare to be told from noise are left out, as are nulls. Without ``most``,
    every value that has a counter may be returned.
    """
    if not 1 <= (most or counters) <= counters <= MAX_COUNTERS:
        raise ValueError(f"need 1 <= most <= counters <= {MAX_COUNTERS}")
    summary = F.call_function("approx_top_k", F.col(value), F.lit(most or counters), F.lit(counters))
    found = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(summary.alias("_found"), F.count(F.lit(1)).alias("total"))
    return found.select(*group_cols, F.explode("_found").alias("_one"), "total").select(
        *group_cols, F.col("_one.item").alias(value), F.col("_one.count").alias("est"), "total"
    )
