"""Integer sets as 64-bit bitmaps: group by `bitmap_block_index` and aggregate `bit_mask` with `bit_or`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def bitmap_block_index(column: str) -> Column:
    """Return the index of the 64-bit block that contains the value."""
    return shiftright(column, 6)


def bit_mask(column: str) -> Column:
    """Return a 64-bit mask with a single bit set at the value's offset within its block."""
    return expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")
