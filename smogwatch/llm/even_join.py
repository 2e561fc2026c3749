"""A join that stays even when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it holds more than one in so many rows, so there are always fewer common keys than this.
SHARES = 1 << 16


def join_common_apart(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row for each key.

    ``lookup.times`` says how many rows have the key, and ``total`` is the number of
    rows or more.  Common keys are broadcast, so their rows stay where they are.  All
    other rows are shuffled by key, which gives no task more than a small share.
    The result has the columns of both sides without ``times``.
    """
    share = F.col("times") * F.lit(SHARES)
    common = lookup.where(share > total).drop("times")
    rare = lookup.where(share <= total).drop("times")
    unmoved = rows.join(F.broadcast(common), key)
    shuffled = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(rare, key)
    return unmoved.unionByName(shuffled)
