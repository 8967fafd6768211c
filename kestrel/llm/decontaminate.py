"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words at fixed places of a short stretch and ignores the
rest, so a passage with some words replaced still shares seeds with its
source.  Training texts send on only the seeds that a bitmap of the
benchmark's seeds lets through; these are joined with the benchmark by
hash.  Each hit carries the words around it, which are then compared place
by place: a stretch of ``STRETCH`` words or more, or a whole shorter item, has
to agree in 80% of them.  A stretch of twice that length has a half that agrees
as well as the whole, so only shorter ones are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import mix, pieces, words
from kestrel.llm.key_filter import KeyFilter, build_filter
from kestrel.session import checkpoint

#: Places of a stretch that a seed reads.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 6, 7))
STRETCH = 13
SIMILARITY = 0.8
LONGEST = 2 * STRETCH - 1
_AROUND = np.arange(1 - LONGEST, LONGEST + max(map(max, SEEDS)))


def seed_hashes(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each seed, the places where it fits into a text, and its hashes there."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    for number, seed in enumerate(SEEDS):
        places = np.flatnonzero(left > seed[-1])
        value = np.full(len(places), number + 1, np.uint64)
        for place in seed:
            value = value * np.uint64(0x9FB21C651E98DF25) + hashes[places + place]
        yield places, mix(value)


def _hits(batches: Iterator[pa.RecordBatch], key: str, known: KeyFilter | None) -> Iterator[pa.RecordBatch]:
    """Seeds with the words around them; where there is a filter, only those that it lets through."""
    for batch in pieces(batches):
        hashes, offsets = words(batch.column("text"))
        short = hashes.astype(np.uint32)
        for places, seeds in seed_hashes(hashes, offsets):
            if known is not None:
                there = known.may_have(seeds)
                places, seeds = places[there], seeds[there]
            if not len(places):
                continue
            text = np.searchsorted(offsets, places, "right") - 1
            around = places[:, None] + _AROUND
            inside = (around >= offsets[text][:, None]) & (around < offsets[text + 1][:, None])
            context = np.where(inside, short[np.clip(around, 0, len(short) - 1)], np.uint32(known is None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seeds.view(np.int64)), batch.column(key).take(pa.array(text)),
                 pa.array((places - offsets[text]).astype(np.int64)), pa.array(np.diff(offsets)[text]),
                 pa.array([row.tobytes() for row in context], pa.binary())],
                ["seed", key, "place", "n_words", "context"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joined hits whose surroundings agree."""
    width = len(_AROUND)
    for batch in batches:
        if not batch.num_rows:
            continue
        own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, width)
                      for c in ("context", "item_context"))
        same = np.cumsum(np.pad(own == other, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        best = lambda length: (same[:, length:] - same[:, :-length]).max(axis=1)
        share = best(STRETCH) / np.minimum(batch.column("item_words").to_numpy(), STRETCH)
        for length in range(STRETCH + 1, LONGEST + 1):
            share = np.maximum(share, best(length) / length)
        good = pa.array(share >= SIMILARITY)
        yield pa.RecordBatch.from_arrays(
            [batch.column(c).filter(good) for c in ("doc_id", "item_id", "place")] + [pa.array(share).filter(good)],
            ["doc_id", "item_id", "place", "share"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item.

    Returns ``doc_id``, ``item_id``, the word ``place`` of the first agreeing seed and the
    ``share`` of equal words in the best stretch, one row per document and
    item.  Words are runs of letters and digits without regard to case.
    Null and empty texts, and items under five words, match nothing; repeated
    rows count once; other columns play no part.
    """
    key = "seed long, {} long, place long, n_words long, context binary"
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    seeds = checkpoint(items.mapInArrow(lambda rows: _hits(rows, "item_id", None), key.format("item_id")))

    known = docs.sparkSession.sparkContext.broadcast(build_filter(seeds.select("seed")))
    hits = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(
        lambda rows: _hits(rows, "doc_id", known.value), key.format("doc_id"))
    seeds = seeds.select("seed", "item_id", F.col("n_words").alias("item_words"), F.col("context").alias("item_context"))
    joined = hits.drop("n_words").join(seeds, "seed")
    found = joined.mapInArrow(_agreeing, "doc_id long, item_id long, place long, share double")
    return found.groupBy("doc_id", "item_id").agg(F.min("place").alias("place"), F.max("share").alias("share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with their columns as they are.

    Rows are told apart by id and text, so those without an id are judged too.
    """
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    found = contaminated(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(found, row == F.col("_row"), "left_anti").select(docs.columns)
