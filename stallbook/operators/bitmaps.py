"""Bitmap-encoded id sets, for filtering a table without a shuffle.

Generated ids are dense, so at one bit per id a bitmap can be broadcast even when a list would be far too large.
A bitmap is a DataFrame with one row per non-empty block of 4,096 ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.session import broadcast_threshold

BLOCK = "_block"
IDS_PER_BLOCK = 64 * 64

# The broadcast threshold applies to Parquet data, which expands by about this factor as a hash table.
# A bitmap gets the same memory budget.
_UNPACKED = 8


def max_broadcast_blocks(spark: SparkSession) -> int:
    """Return the maximum number of blocks in a broadcast bitmap."""
    return _UNPACKED * broadcast_threshold(spark) // (IDS_PER_BLOCK // 8)


def build_bitmap(ids: DataFrame) -> DataFrame:
    """Build a bitmap from a single integer column. Duplicates are allowed and nulls are ignored."""
    positions = (
        ids.toDF("id")
        .where("id is not null")
        .selectExpr("shiftright(id, 6) as word", "int(id & 63) as bit")
    )
    words = positions.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) as bits"))
    words_by_offset = F.expr(
        "map_from_entries(collect_list(struct(int(word & 63), bits))) as _words"
    )
    return words.groupBy(F.shiftright("word", 6).alias(BLOCK)).agg(words_by_offset)


def bitmap_join(df: DataFrame, bitmap: DataFrame, on: str, how: str) -> DataFrame:
    """Join ``df`` to the ids in a broadcast bitmap. A ``left`` join adds ``BLOCK``, null for unmatched rows."""
    blocks = bitmap.selectExpr(
        BLOCK,
        "transform(sequence(0, 63), place -> coalesce(_words[place], 0L)) as _words",
    )
    bit = f"getbit(_words[int(shiftright({on}, 6) & 63)], int({on} & 63))"
    return df.join(
        F.broadcast(blocks),
        F.expr(f"shiftright({on}, 12) = {BLOCK} and {bit} = 1"),
        how,
    ).drop("_words")
