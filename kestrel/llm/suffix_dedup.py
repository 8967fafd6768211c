"""Removal of every passage that stands more than once in a corpus, by suffix sorting.

A string of ``LENGTH`` bytes that starts at two places has the same smallest
hash of its short substrings, its anchor, at the same distance.  The starts of
a text thus fall into regions with one anchor each, and equal strings can
only lie in regions of equal anchors.  Regions are hashed whole and counted:
most either have an anchor of their own or are equal throughout.

What is left, the edges of copied passages, is sorted.  Of the suffixes that start in these regions, only those
smaller than their successors are sorted directly; the others follow from
their successors' order in one scan over the buckets of first bytes.
Neighbours in that order which share ``LENGTH`` bytes are repeats.  A task
gets whole groups of equal anchors, and a crowded group is split by more of
the text around its anchor, until at last one group is one string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from kestrel.llm.arrays import mix, pieces, running_hash, span_hashes, utf8
from kestrel.llm.key_filter import KeyFilter, build_filter
from kestrel.session import run_dir

LENGTH = 200
GRAM = 24
SLICE = 1 << 18
#: Regions of one anchor that are sorted in one task; above it, starts are split to these widths.
CROWDED = 4096
WIDTHS = (64, 16, 4, 1)
SORTED_BYTES = 1 << 20
ROW = "row long, first int, last int, region long"


def regions(column: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Text, first and last start, anchor's place, anchor hash and content hash of every region of a batch."""
    data, offsets = utf8(column)
    gram = min(GRAM, length)
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    running = running_hash(data)
    grams = np.arange(n - gram + 1)
    hashes = span_hashes(running, grams, grams + gram)
    bits = np.uint64(n.bit_length())
    least = (hashes >> bits << bits) | grams.astype(np.uint64)  # the leftmost of equal hashes wins
    wide, window = 1, length - gram + 1
    while 2 * wide <= window:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < window:
        least = np.minimum(least[:wide - window], least[window - wide:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    starts = np.flatnonzero(offsets[text + 1] >= np.arange(len(least)) + length)
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[starts[1:]] != text[starts[:-1]])
    at = np.flatnonzero(new)
    first, last = starts[at], starts[np.append(at[1:], len(starts))[:len(at)] - 1]
    anchors = anchors[at]
    content = mix(span_hashes(running, first, last + length) + (anchors - first).astype(np.uint64))
    text = text[first]
    return text, first - offsets[text], last - offsets[text], anchors - offsets[text], hashes[anchors], content


def _count_regions(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, limit=SLICE):
        *_, anchor, content = regions(batch.column("text"), length)
        yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                                         ["anchor", "region"])


def _repeated_regions(batches: Iterator[pa.RecordBatch], length: int, repeated: KeyFilter,
                      mixed: KeyFilter) -> Iterator[pa.RecordBatch]:
    """Regions whose anchor stands elsewhere, with their bytes where other regions have the same anchor."""
    for batch in pieces(batches, limit=SLICE):
        data, offsets = utf8(batch.column("text"))
        text, first, last, place, anchor, content = regions(batch.column("text"), length)
        keep = repeated.may_have(anchor)
        text, first, last, place, anchor, content = (x[keep] for x in (text, first, last, place, anchor, content))
        said = np.zeros(len(keep), bool)
        said[mixed.may_have(anchor)] = True
        once = np.zeros(len(keep), bool)
        once[np.unique(content, return_index=True)[1]] = True
        begin = offsets[text] + first
        end = offsets[text] + last + length
        whole = data.tobytes()
        strings = [whole[a:b] if c else None for a, b, c in zip(begin.tolist(), end.tolist(), (said & once).tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(text)), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
             pa.array(content.view(np.int64)), pa.array(anchor.view(np.int64)), pa.array(place - first, pa.int32()),
             pa.array(strings, pa.binary())], ["row", "first", "last", "region", "anchor", "place", "string"])


def suffix_order(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted suffixes of ``data`` in the order of their first ``depth`` bytes, by two-stage sorting."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(depth + 1, np.uint8)])
    step = padded[1:n + 1].astype(np.int16) - padded[:n]
    decides = np.where(step != 0, np.arange(n), n - 1)
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    smaller = step[decides] > 0  # than its successor
    # A larger suffix needs its successor's place, and so on up to the next smaller one.
    next_smaller = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, wanted, 1)
    np.add.at(change, next_smaller[wanted] + 1, -1)
    needed = np.cumsum(change[:n]) > 0
    direct = np.flatnonzero(needed & smaller)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")]
    larger = np.flatnonzero(needed & ~smaller)
    larger = larger[np.argsort(data[larger], kind="stable")]
    rank = np.full(n + 1, -1, np.int64)
    order, placed = [], 0
    by_byte = direct[np.argsort(data[direct], kind="stable")]
    for byte in np.unique(data[needed]):
        bucket = larger[slice(*np.searchsorted(data[larger], [byte, int(byte) + 1]))]
        inner = padded[bucket + 1] == byte
        layer, waiting = bucket[~inner], bucket[inner]
        while len(layer):  # a run of one byte is placed from its end to its start
            layer = layer[np.argsort(rank[layer + 1], kind="stable")]
            rank[layer] = np.arange(placed, placed + len(layer))
            order.append(layer)
            placed += len(layer)
            ready = rank[waiting + 1] >= 0
            layer, waiting = waiting[ready], waiting[~ready]
        bucket = by_byte[slice(*np.searchsorted(data[by_byte], [byte, int(byte) + 1]))]
        rank[bucket] = np.arange(placed, placed + len(bucket))
        order.append(bucket)
        placed += len(bucket)
    order = np.concatenate(order) if order else np.empty(0, np.int64)
    flag = np.zeros(n, bool)
    flag[wanted] = True
    return order[flag[order]]


def repeated_starts(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which wanted suffixes share their first ``length`` bytes with a neighbour in the sorted order."""
    order = suffix_order(data, wanted, length)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(length, np.uint8)]), length)
    same = np.zeros(len(order) + 1, bool)
    for at in range(1, len(order), 1 << 16):  # common prefixes of neighbours, as far as they matter
        a, b = order[at - 1:at - 1 + (1 << 16)], order[at:at + (1 << 16)]
        same[at:at + len(b)] = (windows[a[:len(b)]] == windows[b]).all(axis=1)
    return np.sort(order[same[:-1] | same[1:]])


def _sort_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts of each region, as runs; rows come sorted by group, and a group is never parted."""
    held: list[tuple[int, int, int, bytes]] = []
    size, last = 0, None

    def runs() -> pa.RecordBatch:
        data = np.frombuffer(b"".join([row[3] for row in held]), np.uint8)
        sizes = np.array([len(row[3]) for row in held])
        begin = np.cumsum(sizes) - sizes
        starts = sizes - length + 1
        wanted = np.repeat(begin - (np.cumsum(starts) - starts), starts) + np.arange(starts.sum())
        found = repeated_starts(data, wanted, length)
        owner = np.searchsorted(begin, found, "right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        end = found[np.append(at[1:], len(found))[:len(at)] - 1]
        rows = owner[at]
        shift = np.array([row[2] for row in held])[rows] - begin[rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array([row[1] for row in held])[rows], pa.int64()), pa.array(found[at] + shift, pa.int32()),
             pa.array(end + shift, pa.int32())], ["region", "from", "to"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "region", "shift", "string"))):
            if row[0] != last and size >= SORTED_BYTES:
                yield runs()
                held, size = [], 0
            last = row[0]
            held.append(row)
            size += len(row[3])
    if held:
        yield runs()


def _split(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Regions cut to starts within ``width`` of one another, grouped by all the text that these have in common."""
    for batch in batches:
        out = []
        for anchor, region, shift, place, string in zip(
                *(batch.column(c).to_pylist() for c in ("anchor", "region", "shift", "place", "string"))):
            low, high = place - (len(string) - length), place  # distances from a start to the anchor
            for near in range(low // width * width, high + 1, width):
                far = near + width - 1
                begin, end = max(0, place - far), min(len(string) - length, place - near)
                common = string[place - near:place - far + length]
                group = xxh64_intdigest(common, xxh64_intdigest(f"{anchor} {near}")) - (1 << 63)
                out.append((group, region, shift + begin, place - begin, string[begin:end + length]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*out) if out else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
            ["anchor", "region", "shift", "place", "string"])


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared folder and read again, so that no later stage computes it anew."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(texts: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Repeated starts of every text, from a table of ``row`` (long) and ``text``.

    Returns ``row`` and ``spans``: pairs of first and last start of strings
    that start elsewhere too.  Texts without any have no row.
    """
    context = texts.sparkSession.sparkContext
    counted = texts.select("text").mapInArrow(partial(_count_regions, length=length), "anchor long, region long")
    anchors = _stored(counted.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("region") != F.max("region")).alias("mixed")).where("n > 1").drop("n"), "anchors")
    repeated = context.broadcast(build_filter(anchors.select("anchor")))
    mixed = context.broadcast(build_filter(anchors.where("mixed").select("anchor")))
    found = _stored(texts.mapInArrow(
        lambda rows: _repeated_regions(rows, length, repeated.value, mixed.value),
        ROW + ", anchor long, place int, string binary"), "regions")
    classes = found.groupBy("anchor", "region", "place", (F.col("last") - F.col("first")).alias("size")).agg(
        F.count("*").alias("n"), F.max("string").alias("string"))
    classes = _stored(classes, "region-classes")
    whole = classes.where("n > 1").select("region", F.lit(0).alias("from"), F.col("size").alias("to"))
    verdicts = [whole]
    groups = classes.where("string is not null").select("anchor", "region", F.lit(0).alias("shift"), "place", "string")
    for width in (*WIDTHS, 0):
        sizes = groups.groupBy("anchor").count()
        small = groups.join(sizes.where(f"count between 2 and {crowded}").select("anchor"), "anchor", "left_semi")
        verdicts.append(small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
            partial(_sort_groups, length=length), "region long, from int, to int"))
        large = sizes.where(F.col("count") > crowded).select("anchor")
        if large.isEmpty():
            break
        groups = groups.join(large, "anchor", "left_semi")
        if not width:  # every string of such a group is the same
            verdicts.append(groups.select("region", F.col("shift").alias("from"), F.col("shift").alias("to")))
            break
        groups = _stored(groups.mapInArrow(partial(_split, length=length, width=width), groups.schema), "split-regions")
    spans = verdicts[0]
    for more in verdicts[1:]:
        spans = spans.unionByName(more)
    return found.select("row", "first", "region").join(spans, "region").groupBy("row").agg(
        F.collect_set(F.struct((F.col("first") + F.col("from")).alias("from"),
                               (F.col("first") + F.col("to")).alias("to"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes out of the texts.

    Adds ``kept`` (binary: the bytes left, which may part a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (longs) to the columns of
    ``docs``, replacing columns of these names.  All copies of a string go, within one text as well as across
    texts; matches are judged on the input and never cross texts.  Null and
    empty texts keep nothing and lose nothing; equal rows are copies of one another.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    kept = [c for c in docs.columns if c not in added]
    keyed = docs.select(*kept, F.xxhash64("doc_id", "text").alias("_row"))
    spans = repeated_spans(keyed.select(F.col("_row").alias("row"), "text"), length).withColumnsRenamed(
        {"row": "_row", "spans": "_spans"})
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in added[1:])])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                data, left, end, n = (text or "").encode(), [], 0, 0
                for run in sorted(runs or [], key=lambda run: run["from"]):
                    if run["from"] > end or not n:
                        left.append(data[end:run["from"]])
                        n += 1
                    end = max(end, run["to"] + length)
                left.append(data[end:])
                rest = b"".join(left)
                out.append((rest, len(data), len(data) - len(rest), n))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 *(pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), *[pa.int64()] * 3)))], names=schema.names)

    return keyed.join(spans, "_row", "left").select(*kept, "_spans").mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with their repeated passages cut out, in the same columns.

    Characters that a cut parts go as well.  ``n_chars``, where there is one, follows the new text.
    """
    cut = remove_repeats(docs, length)
    text = F.udf(lambda rest: rest.decode("utf-8", "ignore"), "string", useArrow=True)("kept")
    cut = cut.withColumn("text", F.when(F.col("text").isNotNull(), text))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)
