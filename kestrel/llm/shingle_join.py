"""Groups of documents whose word shingles overlap, by a grouped prefix join.

Every document is the set of its distinct shingles in one order for the whole
corpus, rare ones first.  Two sets that overlap enough share a shingle among
their first few, their prefixes.  Sets of equal size and prefix form one group
that stands in the lists of its prefix shingles once; pairs of groups pass by
size, place in the list and a parity bitmap before their members are compared
shingle by shingle.

Only connections count, so a long list is first compared with its leaders alone.
After that, only documents that are not yet connected meet, block by block:
thousands of near copies cost one comparison each instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import BASE, mix, pieces, running_hash, span_hashes, utf8, word_spans
from kestrel.llm.components import connected
from kestrel.llm.tables import stored

SHINGLE_WORDS = 5
#: Least share of shared shingles in the union of two sets, in percent.
PERCENT = 80
#: log2 of the least and greatest number of counters that order the shingles.
FEWEST_SLOTS, MOST_SLOTS = 16, 22
SLOTS_PER_CHUNK = 1 << 14
#: Most members of a list whose pairs are all compared at once; longer lists start with their leaders.
SHORT_LIST = 64
#: Members of a list that one task compares with one another or with as many others.
BLOCK = 2048
#: Groups that a task remembers, to send the prefix of each once.
SEEN_GROUPS = 1 << 20
#: Bits of the parity bitmap of a set.
BITMAP = 1024
#: Most text hashes that are sent to every task instead of shuffling the texts.
BROADCAST_TEXTS = 1_000_000

#: Lower-cases A-Z; ASCII white space is 0 and parts words, every other byte is part of one.
WORD_CODES = np.arange(1, 257).astype(np.uint16)
WORD_CODES[65:91] += 32
WORD_CODES[[9, 10, 11, 12, 13, 32]] = 0


def shingles(column: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a column of texts, and the place of each one's text in the column.

    A text of fewer words than ``width`` is one shingle; a text without words has none.
    """
    data, offsets = utf8(column)
    data = WORD_CODES[data]
    starts, ends = word_spans(data, offsets)
    words = span_hashes(running_hash(data), starts, ends)
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    hashes = words.copy()
    for ahead in range(1, width):
        power = np.uint64(pow(int(BASE), ahead, 1 << 64))
        hashes[:-ahead] += np.where(text[ahead:] == text[:-ahead], words[ahead:] * power, np.uint64(0))
    whole = np.arange(len(words)) - first[text] <= np.maximum(counts - width, 0)[text]
    return mix(hashes[whole]), text[whole]


def shingle_levels(docs: DataFrame, width: int = SHINGLE_WORDS) -> np.ndarray:
    """How common shingles are, by the first bits of their hash: one small level per counter.

    The counters cover every text.  Their number follows the corpus up to a
    bound; shingles that share one differ less in level, which costs
    comparisons, not results.
    """
    log_slots = min(MOST_SLOTS, max(FEWEST_SLOTS, (4 * docs.count()).bit_length()))
    shift = np.uint64(64 - log_slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << log_slots, np.int64)
        for batch in pieces(batches):
            hashes, _ = shingles(batch.column("text"), width)
            counts += np.bincount((hashes >> shift).astype(np.int64), minlength=len(counts))
        if counts.any():
            yield from chunks(enumerate(counts.reshape(-1, SLOTS_PER_CHUNK)))

    def chunks(rows) -> Iterator[pa.RecordBatch]:
        for chunk, counts in rows:
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([counts.tobytes()])], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from chunks(sums.items())

    schema = "chunk int, counts binary"
    total = np.zeros((1 << log_slots) // SLOTS_PER_CHUNK * SLOTS_PER_CHUNK, np.int64).reshape(-1, SLOTS_PER_CHUNK)
    parts = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    for row in parts.toLocalIterator():
        total[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return (4 * np.log2(total.ravel() + 1)).astype(np.uint8)


def _ordered_sets(column: pa.Array, levels: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare ones first, and the offsets of the texts."""
    hashes, text = shingles(column, width)
    level = levels[(hashes >> np.uint64(65 - len(levels).bit_length())).astype(np.int64)]
    order = np.lexsort((hashes, level, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(column) + 1))


def _sums(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the hashes of each span."""
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=running[1:])
    return running[ends] - running[starts]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch], levels, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's set in short: its size, a digest, a bitmap, its group, and the prefix where the group is new to this task.

    The bitmap tells whether an odd or even number of shingles falls on each bit.
    """
    seen: set[int] = set()
    for batch in pieces(batches):
        hashes, offsets = _ordered_sets(batch.column("text"), levels.value, width)
        starts, ends = offsets[:-1], offsets[1:]
        sizes = ends - starts
        again = mix(hashes ^ BASE)
        key = np.stack([mix(_sums(hashes, starts, ends) + sizes.astype(np.uint64)), _sums(again, starts, ends)], axis=1)
        node = pa.Array.from_buffers(pa.binary(16), len(sizes), [None, pa.py_buffer(np.ascontiguousarray(key))])
        bit = (again >> np.uint64(65 - BITMAP.bit_length())).astype(np.int64)
        odd = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * BITMAP + bit, minlength=len(sizes) * BITMAP) & 1
        bitmap = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * (BITMAP // 64),
                                          _longs(np.packbits(odd.astype(np.uint8)).view(np.uint64)))
        kept = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
        group = mix(_sums(again, starts, starts + kept) * BASE + sizes.astype(np.uint64))
        for row, value in enumerate(group.tolist()):
            if value in seen:
                kept[row] = 0
            seen.add(value)
        if len(seen) > SEEN_GROUPS:
            seen.clear()
        lists = np.concatenate([[0], np.cumsum(kept)])
        taken = np.repeat(starts - lists[:-1], kept) + np.arange(lists[-1])
        prefix = pa.ListArray.from_arrays(lists.astype(np.int32), _longs(hashes[taken]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes.astype(np.int64)), node.cast(pa.binary()),
             bitmap, _longs(group), prefix],
            ["doc_id", "text_hash", "n_shingles", "node", "bitmap", "grp", "prefix"])


def _whole_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text."""
    for batch in pieces(batches):
        hashes, text = shingles(batch.column("text"), width)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        offsets = np.searchsorted(text[new], np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.ListArray.from_arrays(offsets, _longs(hashes[new]))], ["node", "shingles"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of tokens that several groups hold, each group once; the rows come sorted by token and group."""
    last, wanted = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
        token, group = rows.column("token").to_numpy(), rows.column("grp").to_numpy()
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (group[1:] != group[:-1])
        rows, token = rows.filter(pa.array(new)), token[new]
        same = token[1:] == token[:-1]
        keep = np.concatenate([[wanted], same]) | np.concatenate([same, [False]])
        last, wanted = rows.slice(rows.num_rows - 1), bool(keep[-1])
        yield rows.slice(0, rows.num_rows - 1).filter(pa.array(keep[:-1]))
    if wanted:
        yield last


def _may_link(a: dict[str, np.ndarray], b: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members of two blocks that are not connected yet and may overlap enough."""
    total = a["n"][:, None] + b["n"]
    least = -(-percent * total // (100 + percent))
    left = np.minimum((a["n"] - a["place"])[:, None], b["n"] - b["place"])
    i, j = np.nonzero((a["root"][:, None] != b["root"]) & (left >= least))
    apart = np.bitwise_count(a["bitmap"][i] ^ b["bitmap"][j]).sum(axis=1, dtype=np.int64)
    close = apart <= total[i, j] - 2 * least[i, j]
    return i[close], j[close]


def _compare_short(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that may link in short lists; the rows come sorted by token.

    Each row is compared with those that stand 1, 2, 3... places before it, all lists at once.
    """
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        done = 0 if held is None else held.num_rows
        token, n, place = (rows[name].to_numpy() for name in ("token", "n", "place"))
        node = rows["node"].combine_chunks()
        for back in range(1, min(SHORT_LIST, len(token))):
            at = np.arange(max(done, back), len(token))
            at = at[token[at] == token[at - back]]
            if not len(at):
                break
            total = n[at] + n[at - back]
            near = np.minimum(n[at] - place[at], n[at - back] - place[at - back]) >= -(-percent * total // (100 + percent))
            yield pa.RecordBatch.from_arrays([node.take(pa.array(at[near])), node.take(pa.array(at[near] - back))], ["a", "b"])
        if rows.num_rows:
            held = rows.slice(max(0, rows.num_rows - SHORT_LIST)).combine_chunks().to_batches()[0]


def _compare_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs that may link in each run of rows with equal ``token``, ``low`` and ``high``; the rows come sorted by these."""
    held: list[pa.RecordBatch] = []

    def pairs() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        data = {name: rows[name].to_numpy() for name in ("n", "place", "root", "own")}
        data["bitmap"] = rows["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        node = rows["node"].combine_chunks()
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        one = np.flatnonzero(data["own"] == low)
        other = np.flatnonzero(data["own"] == high)
        for start in range(0, len(one), 256):
            part = one[start:start + 256]
            i, j = _may_link({k: v[part] for k, v in data.items()}, {k: v[other] for k, v in data.items()}, percent)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(part[i])), node.take(pa.array(other[j]))], ["a", "b"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in ("token", "low", "high")]
        cuts = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        cuts = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(k[a] for k in keys)
            if key != last and held:
                yield from pairs()
                held.clear()
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield from pairs()


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, its lesser end first."""
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link among the members of each list that have different roots.

    A long list is cut into blocks, and each pair of blocks is a task's work of its own.
    """
    sizes = entries.groupBy("token").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most"))
    sizes = sizes.where("least <> most").select("token", "blocks")
    dealt = entries.join(sizes, "token").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other"), "root": F.xxhash64("root")})
    keys = ["token", "low", "high"]
    return _ordered(dealt.drop("blocks", "other").repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        partial(_compare_blocks, percent=percent), "a binary, b binary"))


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and bitmaps allow enough overlap."""
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("bitmap").alias(f"of_{end}")), end)
    differ = F.zip_with("of_a", "of_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)
    total = F.col("n_a") + F.col("n_b")
    return pairs.where(apart <= total - 2 * F.ceil(percent * total / (100 + percent))).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of sets that overlap enough, by comparing all their shingles."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(members.select("node", "text_hash").join(ends, "node").groupBy("node").agg(F.min("text_hash").alias("text_hash")))
    if wanted.count() <= BROADCAST_TEXTS:
        wanted = F.broadcast(wanted)
    sets = stored(texts.join(wanted, "text_hash").dropDuplicates(["node"]).select("node", "text").mapInArrow(
        partial(_whole_sets, width=width), "node binary, shingles array<long>"))
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")), end)
    common = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.where(common * (100 + percent) >= (F.size("of_a") + F.size("of_b")) * percent).select("a", "b")


def overlap_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by steps of at least ``percent`` percent shared shingles.

    Two documents link when their shared shingles make up that share of their
    union.  Returns, for every row of ``docs``, ``doc_id``, ``n_shingles`` (its
    distinct shingles) and ``component_id``, the smallest document id reachable.
    A-Z are lower-cased and ASCII white space parts words.  A text of fewer
    words than ``width`` is one shingle.  Null texts and texts without words
    link with nothing and keep their own id.  Repeated rows and repeated ids
    are rows of their own; a row without an id links others as any text does.
    Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.xxhash64("text").alias("text_hash"))
    levels = spark.sparkContext.broadcast(shingle_levels(docs, width))
    rows = stored(docs.mapInArrow(
        partial(_describe, levels=levels, width=width, percent=percent),
        "doc_id long, text_hash long, n_shingles long, node binary, bitmap array<long>, grp long, prefix array<long>"))
    members = rows.where("n_shingles > 0").groupBy("grp", "node").agg(
        F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("n"), F.min("bitmap").alias("bitmap"))
    lists = rows.select("grp", F.posexplode("prefix").alias("place", "token")).repartition("token").sortWithinPartitions(
        "token", "grp").mapInArrow(_shared, "grp long, place int, token long")
    crowded = members.groupBy("grp").count().where("count > 1").select("grp", F.lit(0).alias("place"), F.col("grp").alias("token"))
    lists = stored(lists.unionByName(crowded))
    members = stored(members.join(lists.select("grp").distinct(), "grp"))
    entries = stored(lists.join(members.select("grp", "node", "n"), "grp").select("token", "node", "n", "place"))

    long = entries.groupBy("token").count().where(F.col("count") > SHORT_LIST).select("token")
    short = entries.join(long, "token", "left_anti").repartition("token").sortWithinPartitions("token").mapInArrow(
        partial(_compare_short, percent=percent), "a binary, b binary")
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)))
    banded = entries.join(long, "token").select("token", F.col("node").alias("a"), band.alias("band"))
    leaders = banded.groupBy("token", "band").agg(F.min("a").alias("b"))
    near = banded.join(leaders, ["token", "band"]).where("a <> b").select("a", "b")
    pairs = stored(_close(_ordered(short.unionByName(near)), members, percent))
    texts = docs.select("text", "text_hash")
    links = stored(_linked(pairs, texts, members, width, percent))
    roots = connected(links).withColumnRenamed("id", "node")

    placed = entries.join(long, "token").join(members.select("node", "bitmap"), "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    more = stored(_candidates(placed, percent))
    more = more if more.isEmpty() else stored(_linked(more, texts, members, width, percent))
    if not more.isEmpty():
        roots = connected(links.unionByName(more)).withColumnRenamed("id", "node")

    named = rows.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
