"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

A fingerprint has 64 bits.  Two that differ in at most ``radius`` bits agree
in all but ``radius`` of any equal parts of the 64 bits, so every link is found among fingerprints
that agree in some choice of parts.  Within such a bucket the fingerprints
are stored as bit planes: one machine word holds the same bit of 64
fingerprints, carry-save counters add up 64 distances at once, and a query
leaves as soon as every distance has passed the radius.

Equal fingerprints are one entry, buckets send back a tree of links instead
of all pairs, and a crowded bucket is compared by pairs of its blocks in
separate tasks, so neither copies nor near copies gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kestrel.llm.arrays import pieces
from kestrel.llm.components import connected
from kestrel.session import checkpoint

SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints of a bucket that one task compares with one another or with as many others.
BLOCK = 4096
WANTED_BUCKET = 512
_HASH = partial(xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, ASCII white space parts words, and repeated shingles
    count as often as they stand.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(_HASH, map(b" ".join, shingles)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` (both as signed longs) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


def bucket_masks(n: int, radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree under one at least.

    The 64 bits fall into equal parts, ``radius`` of which a mask leaves out; there are
    as many parts as keep a bucket of ``n`` random fingerprints small.
    """
    parts = radius + 1
    while n / 2 ** (64 * (parts - radius) // parts) > WANTED_BUCKET and parts < 2 * radius + 2:
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, parts - radius)]


def near(queries: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which values lie within ``radius`` bits of each query: the queries that have one, and a row of bits for each.

    Counters hold the distances of 64 values in one word per binary digit.
    They start so that the top digit turns on, and stays on, beyond the radius.
    """
    digits = int(radius).bit_length() + 1
    top = 1 << (digits - 1)
    words = -(-len(values) // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    full = ~np.uint64(0)
    offset = top - 1 - radius
    live = np.arange(len(queries))
    counters = [np.full((len(queries), words), full if offset >> d & 1 else 0, np.uint64) for d in range(digits)]
    for bit in range(64):
        flip = np.where(queries[live] >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
        carry = planes[bit][None, :] ^ flip[:, None]
        for digit in counters[:-1]:
            digit ^= carry
            carry &= ~digit
        counters[-1] |= carry
        if bit % 8 == 7 and bit > 8:
            stay = (counters[-1] != full).any(axis=1)
            if not stay.all():
                live, counters = live[stay], [digit[stay] for digit in counters]
            if not len(live):
                break
    bits = np.unpackbits((~counters[-1]).view(np.uint8), axis=1, bitorder="little")[:, :len(values)]
    return live, bits.astype(bool)


def bucket_links(values: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of links for each group of fingerprints that hang together within the bucket."""
    label = np.arange(len(values))
    step = max(1, (1 << 21) // len(values))
    for start in range(0, len(values), step):
        rows, bits = near(values[start:start + step], values, radius)
        for row in np.flatnonzero(bits.sum(axis=1) > 1):
            found = np.unique(label[bits[row]])
            if len(found) > 1:
                label[np.isin(label, found[1:])] = found[0]
    linked = np.flatnonzero(label != np.arange(len(values)))
    return ids[linked], ids[label[linked]]


def _compare_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows of the same bucket; the rows come sorted by bucket."""
    held: list[list[np.ndarray]] = []

    def links(run: list[np.ndarray]) -> list[np.ndarray]:
        return list(bucket_links(run[0].view(np.uint64), run[1], radius)) if len(run[0]) > 1 else []

    def joined() -> list[np.ndarray]:
        return [np.concatenate(column) for column in zip(*held)]

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in ("mask", "bucket", "low", "high")]
        data = [batch.column(c).to_numpy() for c in ("fingerprint", "doc_id")]
        new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        cuts = [0, *new.tolist(), batch.num_rows]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(k[a] for k in keys)
            if key != last and held:
                found.append(links(joined()))
                held.clear()
            last = key
            held.append([column[a:b] for column in data])
        if found := [pair for pair in found if pair]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])
    if held and (found := links(joined())):
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in found], ["a", "b"])


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints: enough to connect all within ``radius`` bits.

    ``distinct`` has a long ``doc_id`` for each ``fingerprint``; the fingerprint itself will do.
    """
    masks = bucket_masks(distinct.count(), radius)
    keyed = distinct.select("doc_id", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"),
                 F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("bucket"))
        for i, m in enumerate(masks)))).alias("key")).select("doc_id", "fingerprint", "key.*")
    sizes = keyed.groupBy("mask", "bucket").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = keyed.join(sizes, ["mask", "bucket"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("mask", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                         "fingerprint", "doc_id")
    keys = ["mask", "bucket", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        partial(_compare_buckets, radius=radius), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """`fingerprints` of all rows with ``root``, a fingerprint that stands for the whole group."""
    rows = checkpoint(fingerprints(docs, shingle_words))
    distinct = checkpoint(rows.select("fingerprint").distinct())
    roots = connected(fingerprint_links(distinct.withColumn("doc_id", F.col("fingerprint")), radius))
    named = distinct.join(roots, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    return rows.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest document id reachable, for every row.  Null and empty texts, and
    those without words, have fingerprint 0 and link as any other; so do rows
    without a ``doc_id``.  Other columns of ``docs`` play no part.
    """
    rows = _grouped(docs, shingle_words, radius)
    least = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, rows without one last.

    Of different texts under one id, each is a document of its own.  Repeated
    rows of a kept document go too.  The columns stay as they are.
    """
    rows = _grouped(docs, shingle_words, radius)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    first = rows.groupBy("root").agg(F.min_by(F.struct("doc_id", "text_hash"), place).alias("first"))
    key = F.xxhash64("doc_id", "text_hash")
    copies = rows.join(first, "root").where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first"))).select(
        key.alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return keyed.join(copies, "_row_key", "left_anti").dropDuplicates(["_row_key"]).select(docs.columns)
