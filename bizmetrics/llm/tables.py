"""Tables a job writes once and reads several times, and fixed-size membership filters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizmetrics.session import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared checkpoint folder and read it back.

    The files survive the loss of executors and cut the lineage, and the work
    behind them is done once however often the result is read.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_bits(keys: DataFrame, column: str, log2_bits: int = 26) -> np.ndarray:
    """A Bloom filter (two probes) of the 64-bit values of a column, as bytes.

    Its size depends on log2_bits alone (8 MB by default), whatever the number of
    keys, so it can always be broadcast. With very many keys it lets more rows
    pass; it only ever saves work before an exact join.
    """
    k = F.col(column).cast("bigint")
    probes = F.array(F.shiftrightunsigned(k, 64 - log2_bits),
                     F.shiftrightunsigned(k, 3).bitwiseAND(F.lit((1 << log2_bits) - 1)))
    words = (keys.where(k.isNotNull()).select(F.explode(probes).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))).toArrow()
    out = np.zeros(1 << (log2_bits - 6), dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys may be in the filter."""
    log2_bits = int(len(bits) * 8).bit_length() - 1
    keys = keys.view(np.uint64)

    def probe(where: np.ndarray) -> np.ndarray:
        return (bits[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)) & 1 == 1

    found = probe(keys >> np.uint64(64 - log2_bits))
    some = np.flatnonzero(found)
    found[some] = probe((keys[some] >> np.uint64(3)) & np.uint64((1 << log2_bits) - 1))
    return found


def passing(df: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """The rows of df whose 64-bit key may be in the filter; an exact join has to follow."""
    shared = df.sparkSession.sparkContext.broadcast(bits)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_contain(shared.value, batch[column].to_numpy(zero_copy_only=False))))

    return df.mapInArrow(keep, df.schema)
