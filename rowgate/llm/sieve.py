"""A broadcast filter of fixed size that spares rows without partners a shuffle.

It never drops a row that has a partner.  With more values than it has room
for it only lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB, whatever the number of values.
BITS = 1 << 24


def build_sieve(df: DataFrame, column: str) -> Broadcast:
    """The sieve of the long values in ``column``."""
    slots = df.select(F.expr(f"int(pmod(`{column}`, {BITS}))").alias("slot"))
    found = slots.groupBy(F.expr("slot div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 32))").alias("bits")).toArrow()
    bits = np.zeros(BITS // 32, np.uint32)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return df.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False where a value of type int64 is surely not in the sieve."""
    at = values % BITS
    return bits[at // 32] >> (at % 32).astype(np.uint32) & np.uint32(1) > 0
