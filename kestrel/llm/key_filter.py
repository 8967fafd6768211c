"""A bitmap of 64-bit keys that lets tasks leave out rows which can't join.

It never loses a key.  It may pass a few others, so a join or a count always
follows; a bitmap too small for its keys costs shuffled rows, not results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the least and greatest number of bits: 128 KB to 64 MB.
SMALLEST, LARGEST = 20, 29
BUILD_TASKS = 8
_SKIPS = (0, 17, 31)


class KeyFilter:
    def __init__(self, log_bits: int):
        self.log_bits = log_bits
        self.bits = np.zeros(1 << (log_bits - 3), np.uint8)

    def _places(self, keys: np.ndarray, skip: int) -> np.ndarray:
        return ((keys << np.uint64(skip)) | (keys >> np.uint64(63 - skip))) >> np.uint64(64 - self.log_bits)

    def add(self, keys: np.ndarray) -> None:
        for skip in _SKIPS:
            place = self._places(keys, skip)
            np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Indices of the keys that may be among those added."""
        found = np.arange(len(keys))
        for skip in _SKIPS:
            place = self._places(keys[found], skip)
            byte = self.bits[place >> np.uint64(3)]
            found = found[(byte >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)]
        return found


def build_filter(keys: DataFrame) -> KeyFilter:
    """The filter of a table's only column, a well-mixed long; tasks fill bitmaps that the driver joins."""
    log_bits = min(LARGEST, max(SMALLEST, (16 * keys.count()).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = KeyFilter(log_bits)
        for batch in batches:
            own.add(batch.column(0).to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array([own.bits.tobytes()])], ["bits"])

    whole = KeyFilter(log_bits)
    for row in keys.coalesce(BUILD_TASKS).mapInArrow(fill, "bits binary").toLocalIterator():
        whole.bits |= np.frombuffer(row["bits"], np.uint8)
    return whole


def matching(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys``; most of the others are left out before rows are shuffled."""
    known = rows.sparkSession.sparkContext.broadcast(build_filter(keys.select(F.xxhash64(column))))

    @F.pandas_udf("boolean")
    def may_match(hashed: pd.Series) -> pd.Series:
        found = np.zeros(len(hashed), bool)
        found[known.value.may_have(hashed.to_numpy().view(np.uint64))] = True
        return pd.Series(found)

    return rows.where(may_match(F.xxhash64(column))).join(keys, column, "left_semi")
