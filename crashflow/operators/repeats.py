"""Telling rows whose key occurs once from the others without moving them.

Most keys of a feed occur once, and their rows are already final.  Only the
rows of repeated keys have to meet, so only they need a shuffle.  The repeated
keys may be too many to broadcast, so they are marked in a bitmap of hashes
whose size is fixed: a single row that shares a mark merely takes the longer way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eight megabytes of bits: with eight million repeated keys, one single row in nine is taken for a repeated one.
MARKS = 1 << 26


def split_repeated(rows: DataFrame, *key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: rows whose key occurs once, and all others with possibly some more single ones.

    Keys are compared by hash, in which nulls count as nothing.
    """
    mark = F.pmod(F.xxhash64(*key), F.lit(MARKS)) + 1
    repeated = rows.select(F.xxhash64(*key).alias("hash")).groupBy("hash").count().where("count > 1")
    found = F.pmod("hash", F.lit(MARKS)) + 1
    marks = repeated.groupBy(F.bitmap_bucket_number(found).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(found)).alias("_marks")
    )
    place = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(marks), F.bitmap_bucket_number(mark) == F.col("_bucket"), "left")
    return looked_up.where(~marked).select(*rows.columns), looked_up.where(marked).select(*rows.columns)
