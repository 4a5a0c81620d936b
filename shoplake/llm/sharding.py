"""Sharding by histogram sort: shards of near equal bytes, with all copies of a text in one shard.

The key orders documents by a hash of the text, then of the id, so equal texts lie together.  Exact bytes between
candidate borders are counted over all partitions, and heavy intervals are divided again until a border between any
two of them is close enough to every place.  Texts that are large with all their copies go whole into the emptiest
shards, and the run of all other texts is cut to fill the shards up.  Then one exchange puts every row in its place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import pandas_udf

SHARDS = 8
# How far a border may lie from its place, as a share of a shard.
TOLERANCE = 0.001
# Rows that one task numbers at once; larger intervals are divided.
CELL_ROWS = 1_000_000
# The low half of a key tells copies of a text apart.
ID_BITS = 32


@dataclass
class Histogram:
    """Intervals of the key space that hold rows, in order: first key, width in bits, and exact bytes and rows."""

    starts: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    rows: np.ndarray

    def share(self, shards: int) -> float:
        return self.size.sum() / shards

    def of_text(self, counts: np.ndarray) -> np.ndarray:
        """For each interval the sum of ``counts`` over all intervals of its text."""
        _, text = np.unique(self.starts >> ID_BITS, return_inverse=True)
        sums = np.zeros(len(counts), np.int64)
        np.add.at(sums, text, counts)
        return sums[text]

    def whole(self, shards: int) -> np.ndarray:
        """Whether an interval holds one text only, which isn't larger than a shard with all its copies, or has none."""
        one_text = (self.bits <= ID_BITS) | (self.rows == 1)
        return one_text & ((self.of_text(self.size) <= self.share(shards)) | (self.of_text(self.rows) == 1))


def room_left(filled: np.ndarray, more: int) -> np.ndarray:
    """How ``more`` bytes are poured into the shards so that the emptiest ones reach one level."""
    level = ((more + np.cumsum(np.sort(filled))) / np.arange(1, len(filled) + 1)).min()
    return np.maximum(level - filled, 0)


def place_intervals(histogram: Histogram, shards: int) -> np.ndarray:
    """The shard of each interval: large texts first, each in the emptiest shard, then the others in key order."""
    sizes = histogram.of_text(histogram.size)
    large = histogram.whole(shards) & (sizes > 2 * TOLERANCE * histogram.share(shards))
    _, first, text = np.unique(histogram.starts[large] >> ID_BITS, return_index=True, return_inverse=True)
    sizes, place, filled = sizes[large][first], np.zeros(len(first), np.int64), np.zeros(shards)
    for at in np.argsort(-sizes, kind="stable"):
        place[at] = filled.argmin()
        filled[place[at]] += sizes[at]
    run = histogram.size[~large]
    middles = np.cumsum(run) - run / 2
    shard = np.empty(len(large), np.int64)
    shard[large] = place[text]
    shard[~large] = np.searchsorted(np.cumsum(room_left(filled, run.sum()))[:-1], middles, "right")
    return shard


def rows_before(histogram: Histogram, shard: np.ndarray) -> np.ndarray:
    """For each interval the rows of earlier intervals in its shard."""
    order = np.argsort(shard, kind="stable")
    before = np.cumsum(histogram.rows[order]) - histogram.rows[order]
    first = np.searchsorted(shard[order], shard[order])
    out = np.empty(len(order), np.int64)
    out[order] = before - before[first]
    return out


def sort_key(text: Column, identity: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit(-1 << ID_BITS)).bitwiseOR(F.xxhash64(identity).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def _interval(starts: np.ndarray):
    @pandas_udf("int")
    def interval(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, key.to_numpy(), "right") - 1).astype("int32")

    return interval


def _count(keys: DataFrame, starts: np.ndarray, bits: np.ndarray) -> Histogram:
    found = keys.groupBy(_interval(starts)("key").alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas()
    found = found.sort_values("at")
    at = found["at"].to_numpy(np.int64)
    return Histogram(starts[at], bits[at], found["size"].to_numpy(np.int64), found["rows"].to_numpy(np.int64))


def split_keys(keys: DataFrame, shards: int, cell_rows: int = CELL_ROWS) -> Histogram:
    """A histogram of (key, size) rows fine enough for ``shards`` near equal shards and for cells of ``cell_rows`` rows."""
    total = keys.count()
    first = min(32, max(10, int(np.ceil(np.log2(max(4 * total / cell_rows, 2 * shards / TOLERANCE))))))
    starts = np.sort((np.arange(1 << first, dtype=np.uint64) << np.uint64(64 - first)).astype(np.int64))
    histogram = _count(keys, starts, np.full(len(starts), 64 - first))
    while True:
        heavy = (histogram.size > 2 * TOLERANCE * histogram.share(shards)) & ~histogram.whole(shards)
        coarse = (heavy | (histogram.rows > cell_rows)) & (histogram.bits > 0) & (histogram.rows > 1)
        if not coarse.any():
            return histogram
        starts, bits = [histogram.starts[~coarse]], [histogram.bits[~coarse]]
        for start, width in zip(histogram.starts[coarse], histogram.bits[coarse], strict=True):
            # a division never steps over the border between text and id
            finer = max(width - 11, ID_BITS if width > ID_BITS else 0)
            starts.append(start + (np.arange(1 << int(width - finer), dtype=np.int64) << np.int64(finer)))
            bits.append(np.full(len(starts[-1]), finer))
        order = np.argsort(np.concatenate(starts))
        histogram = _count(keys, np.concatenate(starts)[order], np.concatenate(bits)[order])


def shard_documents(documents: DataFrame, shards: int = SHARDS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The documents, each with its shard and its slot there; one row per row.

    Adds, in place of any columns of these names, size (UTF-8 bytes of the text plus 1; a
    NULL text has none), text_crc32, shard (from 0) and slot (from 0, without gaps).
    Copies of a text share a shard, unless they are larger than one.  Shards differ in
    bytes by a few thousandths at most, unless so few texts hold the bytes that they
    can't be dealt evenly.  Very long texts are placed like others.
    """
    sized = documents.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "text_crc32": F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")),
        "_shard_key": sort_key(F.col("text"), F.col("doc_id")),
    })
    keys = sized.select(F.col("_shard_key").alias("key"), "size").checkpoint()
    histogram = split_keys(keys, shards, cell_rows)
    shard = place_intervals(histogram, shards)
    starts, base = histogram.starts, rows_before(histogram, shard)

    @pandas_udf("shard int, base long")
    def place(cell: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard[cell].astype("int32"), "base": base[cell]})

    in_cell = Window.partitionBy("_shard_cell").orderBy("_shard_key", "doc_id")
    numbered = sized.withColumn("_shard_cell", _interval(starts)("_shard_key")).withColumn("_shard_row", F.row_number().over(in_cell))
    return numbered.withColumn("_shard_place", place("_shard_cell")).withColumns({
        "shard": F.col("_shard_place.shard"), "slot": F.col("_shard_place.base") + F.col("_shard_row") - 1
    }).drop("_shard_key", "_shard_cell", "_shard_row", "_shard_place")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in eight shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
