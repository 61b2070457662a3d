"""A fixed-size filter of ids, so that wide rows need no shuffle to be selected."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_BUCKET_BITS = 32768


class IdFilter:
    """Tells which ids may belong to a set; never misses one that does.

    The filter has ``BITS`` bits, 16 MB, whatever the number of ids.  The more
    ids it holds, the more others pass as well, so a join by id has to follow.
    """

    def __init__(self, ids: DataFrame):
        spark = ids.sparkSession
        # The functions count bits from 1 and keep one map per 32768 of them.
        bit = F.pmod(F.col("id"), F.lit(BITS)) + 1
        maps = (
            ids.select(F.bitmap_bucket_number(bit).alias("k"), F.bitmap_bit_position(bit).alias("p"))
            .groupBy("k")
            .agg(F.bitmap_construct_agg("p").alias("bits"))
            .collect()
        )
        table = np.zeros((BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
        for k, bits in maps:
            table[k - 1] = np.frombuffer(bytes(bits), np.uint8)
        self.shared = spark.sparkContext.broadcast(table.reshape(-1))

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        at = np.mod(ids, BITS)
        return (self.shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
