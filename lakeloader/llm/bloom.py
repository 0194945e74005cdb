"""Bloom filters built and probed with built-in column functions only.

A filter is a literal array of 64-bit words, so probing it needs no join and no
broadcast exchange. It reaches the driver once while it is built; its size is
fixed by ``bits`` and never by the data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 5


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` bits in 64-bit words; ``seed`` keeps filters over the same keys independent."""

    bits: int
    seed: int
    words: tuple[int, ...]

    def contains(self, key: Column) -> Column:
        """False only for keys that were never added; a NULL key is never contained."""
        table = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        probes = F.array(*_positions(key, self.bits, self.seed))
        is_set = lambda bit: F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
        return key.isNotNull() & F.forall(probes, is_set)


def _positions(key: Column, bits: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(probe)), F.lit(bits)) for probe in range(PROBES)]


def build_filter(keys: DataFrame, key: str, bits: int, seed: int = 0) -> BloomFilter:
    """A filter holding every non-NULL ``key``. At most ``bits / 64`` words come back to the driver."""
    bits = max(64, -(-bits // 64) * 64)
    bit = F.col("bit")
    rows = (
        keys.where(F.col(key).isNotNull())
        .select(F.explode(F.array(*_positions(F.col(key), bits, seed))).alias("bit"))
        .groupBy(F.shiftright(bit, 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("value"))
        .collect()
    )
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["value"]
    return BloomFilter(bits, seed, tuple(words))
