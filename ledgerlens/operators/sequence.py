"""Order-dependent operators that stay parallel when one key is huge.

A plain ``Window.partitionBy(owner).orderBy(id)`` puts every row of an owner in
one task. An owner can hold a third of all rows, so running totals are computed
in two levels instead: a running sum inside fixed-size blocks of the order
column, plus the sum of all earlier blocks of the same key. Both windows are
bounded by the block size and by the number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def running_total(df: DataFrame, by: Sequence[str], order: str | Sequence[str], value: Column | str,
                  out: str, block_size: int = DEFAULT_BLOCK, block: Column | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``by`` key up to and
    including this row in ``order``.

    Rows are cut into blocks: by default ``floor(order / block_size)`` of a single
    integer order column, or the given ``block`` expression, which must be
    non-decreasing in ``order`` (for example the day of a time column).
    """
    by = list(by)
    order = [order] if isinstance(order, str) else list(order)
    value = F.col(value) if isinstance(value, str) else value
    blk = "__blk"
    block = block if block is not None else F.floor(F.col(order[0]) / F.lit(block_size))
    staged = df.withColumns({blk: block, "__v": value})
    inner = Window.partitionBy(*by, blk).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    staged = staged.withColumn("__in", F.sum("__v").over(inner))
    blocks = staged.groupBy(*by, blk).agg(F.sum("__v").alias("__bt"))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*by, blk, F.sum("__bt").over(before).alias("__off"))
    joined = staged.join(blocks, [*by, blk], "left")
    zero = F.lit(0).cast(joined.schema["__in"].dataType)
    return joined.withColumn(out, F.coalesce("__off", zero) + F.col("__in")).drop(
        blk, "__v", "__in", "__off")


def sequence_number(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str,
                    block: Column) -> DataFrame:
    """Add ``out`` = 1-based position within the key, by ``order``.

    ``block`` must be non-decreasing in ``order``, such as the day of a time; it is the
    unit that one task numbers. Blocks come from the data, so recomputed partitions give
    the same numbers.
    """
    return running_total(df, by, order, F.lit(1).cast("bigint"), out, block=block)


def previous_value(df: DataFrame, by: Sequence[str], order: str, value: Column | str, out: str,
                   block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out`` = ``value`` of the row before this one in ``order`` within the key, or NULL.

    As in :func:`running_total`, a task sorts one block of the integer ``order`` column; the
    last row of the block before stands in for the first row's predecessor.
    """
    by, blk = list(by), "__blk"
    value = F.col(value) if isinstance(value, str) else value
    staged = df.withColumns({blk: F.floor(F.col(order) / F.lit(block_size)), "__v": value})
    last = staged.groupBy(*by, blk).agg(F.max_by("__v", order).alias("__last"))
    before = last.select(*by, blk, F.lag("__last").over(Window.partitionBy(*by).orderBy(blk)).alias("__before"))
    inner = Window.partitionBy(*by, blk).orderBy(order)
    joined = staged.withColumns({"__at": F.row_number().over(inner), "__in": F.lag("__v").over(inner)}).join(before, [*by, blk])
    return joined.withColumn(out, F.when(F.col("__at") == 1, F.col("__before")).otherwise(F.col("__in"))).drop(
        blk, "__v", "__at", "__in", "__before")
