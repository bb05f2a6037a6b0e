"""Dimension joins: broadcast behind a checked size, a shuffle join beyond it.

Platforms, products and addresses join fact rows on keys with very few
values (three or four platforms, a handful of restaurants). A shuffle join
on such a key would put whole platforms on single tasks, so these sides are
broadcast, but only after counting them: a dimension above ``max_rows`` is
left to the planner (shuffle join, with adaptive execution splitting skewed
partitions). Counting a dimension reads little (Parquet answers from its
footers), and the count does not depend on the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_MAX_ROWS = 1_000_000


def dimension(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS, bound: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    ``bound`` is a table with at least as many rows as ``df`` (the raw
    dimension ``df`` was cleaned or projected from); counting it instead needs
    no shuffle, as Parquet answers a plain count from file footers.
    """
    rows = (bound if bound is not None else df).count()
    return F.broadcast(df) if rows <= max_rows else df


def expand(df: DataFrame, by: DataFrame, block_rows: int = 10_000, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Every row of ``df`` once for each row of ``by``, a dimension whose columns are added.

    ``by`` is dealt into blocks, and each row of ``df`` is joined with every
    block by its number. So a ``by`` too large to broadcast is spread over as
    many join keys as it has blocks.
    """
    rows = by.count()
    blocks = max(1, -(-rows // block_rows))
    dealt = by.withColumn("_block", F.pmod(F.xxhash64(*by.columns), F.lit(blocks)).cast("int"))
    numbers = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    return df.withColumn("_block", numbers).join(F.broadcast(dealt) if rows <= max_rows else dealt, "_block").drop("_block")
