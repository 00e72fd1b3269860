"""Join helpers: broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row ceiling for broadcasting a side whose size depends on the data.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Keys that may be joined apart from the others because they hold so many rows.
MAX_HOT_KEYS = 1000


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size has a fixed bound (a top-k list, k centres)."""
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The check runs a count bounded by ``max_rows + 1`` rows. Above the limit
    the frame is returned unhinted, so Spark plans a shuffle join (with AQE
    splitting skewed partitions). Callers should persist ``df`` first when it
    is expensive to compute.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key, where a single key may hold much of ``rows``.

    ``count`` names the column of ``per_key`` with each key's number of rows.
    Keys with over a thousandth of all rows, of which there are fewer than a
    thousand, are broadcast, so their rows stay where they are; the others are
    joined by a shuffle. Both tables are read more than once. Rows with a null
    key are left out.
    """
    limit = (per_key.agg(F.sum(count)).first()[0] or 0) / MAX_HOT_KEYS
    hot = F.broadcast(per_key.where(F.col(count) > limit))
    rest = per_key.where(F.col(count) <= limit)
    others = rows.join(hot.select(*keys), keys, "left_anti").join(rest, keys)
    return rows.join(hot, keys).unionByName(others)
