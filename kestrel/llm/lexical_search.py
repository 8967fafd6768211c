"""Ranked keyword search of a whole corpus with exact ball trees.

A document is a sparse vector of whole-number term scores, an item one of term
weights, and a match is their inner product.  Each task arranges its documents
in balanced trees.  A subtree knows the centre of its vectors and the distance
of the farthest one, which bounds every match below it; the search opens the
most promising subtree first and stops when none can reach the best ``k``
found so far.  Bounds are rounded up, and leaves are scored in whole numbers,
so the ranking is that of comparing every item with every document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.arrays import pieces, words
from kestrel.session import checkpoint

BEST = 20
#: Items and characters of items that are searched at once and sent to every task.
BLOCK_ITEMS, BLOCK_CHARS = 500, 1 << 17
TREE_DOCS = 8192
LEAF_DOCS = 32


def _vectors(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number of terms of each document, and how often it has which of ``terms`` (sorted hashes)."""
    for batch in pieces(batches):
        hashes, offsets = words(batch.column("text"))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[place] == hashes
        keys, counts = np.unique(doc[known] * len(terms) + place[known], return_counts=True)
        ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets).astype(np.int64)),
             pa.ListArray.from_arrays(ends, pa.array((keys % len(terms)).astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["doc_id", "n_terms", "terms", "counts"])


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


@dataclass
class BallTree:
    """Sparse vectors in tree order, with the centre and radius of every node of a complete binary tree."""

    term: np.ndarray
    value: np.ndarray
    offsets: np.ndarray
    order: np.ndarray
    edges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, term: np.ndarray, value: np.ndarray, offsets: np.ndarray, scale: np.ndarray) -> BallTree:
        """Halve the documents level by level along the line between two that lie far apart.

        ``scale`` stretches each term's axis, for tighter bounds; matches don't depend on it.
        """
        n, width = len(offsets) - 1, len(scale)
        sizes = np.diff(offsets)
        doc = np.repeat(np.arange(n), sizes)
        point = value * scale[term]
        norm = np.bincount(doc, point * point, n)
        depth = max(0, math.ceil(math.log2(max(1, n / LEAF_DOCS))))
        order, centres, radii = np.arange(n), [], []

        def along(lines: np.ndarray, node: np.ndarray) -> np.ndarray:
            return np.bincount(doc, point * lines.ravel()[node[doc] * width + term], n)

        for level in range(depth + 1):
            edges = (np.arange((1 << level) + 1) * n) >> level
            node = np.empty(n, np.int64)
            node[order] = np.repeat(np.arange(1 << level), np.diff(edges))
            centre = np.bincount(node[doc] * width + term, point, width << level).reshape(-1, width)
            centre /= np.maximum(np.diff(edges), 1)[:, None]
            square = (centre * centre).sum(axis=1)[node]
            away = np.maximum(norm + square - 2 * along(centre, node), 0) + 1e-9 * (norm + square)
            centres.append(centre)
            radii.append(np.sqrt(np.maximum.reduceat(away[order], edges[:-1])) if n else np.zeros(1))
            if level == depth:
                break
            ends = []
            for _ in range(2):
                far = np.lexsort((away, node))[edges[1:] - 1]
                line = np.zeros((1 << level, width))
                mine = np.flatnonzero(far[node[doc]] == doc)
                line[node[doc[mine]], term[mine]] = point[mine]
                ends.append(line)
                away = norm - 2 * along(line, node)
            order = np.lexsort((along(ends[1] - ends[0], node), node))
        taken = np.repeat(offsets[order] - np.concatenate([[0], np.cumsum(sizes[order])[:-1]]), sizes[order]) + np.arange(len(term))
        return cls(term[taken], value[taken], np.concatenate([[0], np.cumsum(sizes[order])]), order, edges,
                   np.concatenate(centres), np.concatenate(radii))

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: list, best: list[tuple], k: int) -> None:
        """Bring ``best``, a heap of (score, reversed id, id), up to date with this tree's documents."""
        leaves = len(self.edges) - 1
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            least = best[0][0] if len(best) == k else 1
            if -bound < least:
                return
            if node < leaves - 1:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(open_nodes, (max(bound, -bounds[child]), child))
                continue
            low, high = self.edges[node - leaves + 1:node - leaves + 3]
            a, z = self.offsets[low], self.offsets[high]
            sums = np.concatenate([[0], np.cumsum(query[self.term[a:z]] * self.value[a:z])])
            scores = np.diff(sums[self.offsets[low:high + 1] - a])
            for row in np.flatnonzero(scores >= least).tolist():
                doc_id = ids[self.order[low + row]]
                found = (int(scores[row]), -math.inf if doc_id is None else -doc_id, doc_id)
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found[:2] > best[0][:2]:
                    heapq.heapreplace(best, found)


def _search(batches: Iterator[pa.RecordBatch], queries: np.ndarray, scale: np.ndarray, documents: int, length: int,
            k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of this task for each query."""
    best: list[list[tuple]] = [[] for _ in queries]
    points = queries / scale
    reach = np.sqrt((points * points).sum(axis=1))

    def use(rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        offsets = np.concatenate([[0], np.cumsum(rows["terms"].combine_chunks().value_lengths().to_numpy())]).astype(np.int64)
        term = rows["terms"].combine_chunks().flatten().to_numpy().astype(np.int64)
        times = rows["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        size = np.array([75 + 25 * n * documents // length for n in rows["n_terms"].to_pylist()], np.int64)
        value = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(size, np.diff(offsets)))
        tree = BallTree.build(term, value, offsets, scale)
        bounds = (points @ tree.centres.T + reach[:, None] * tree.radii) * (1 + 1e-9) + 1
        ids = rows["doc_id"].to_pylist()
        for number, query in enumerate(queries):
            tree.search(query, bounds[number], ids, best[number], k)

    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= TREE_DOCS:
            use(pa.Table.from_batches(held))
            held, count = [], 0
    if count:
        use(pa.Table.from_batches(held))
    rows = [(number, doc_id, score) for number, found in enumerate(best) for score, _, doc_id in found]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))],
            ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for a bounded list of items."""
    spark = docs.sparkSession
    hashes, offsets = words(pa.array([row["text"] for row in items], pa.string()))
    terms, place = np.unique(hashes, return_inverse=True)
    if not len(terms):
        return spark.createDataFrame([], "query int, doc_id long, score long")
    rows = checkpoint(docs.mapInArrow(partial(_vectors, terms=terms),
                                      "doc_id long, n_terms long, terms array<int>, counts array<int>"))
    documents, length = rows.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = np.zeros(len(terms), np.int64)
    for row in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, n) for n in holders.tolist()], np.int64)
    queries = np.zeros((len(items), len(terms)), np.int64)
    np.add.at(queries, (np.repeat(np.arange(len(items)), np.diff(offsets)), place), 1)
    scale = np.sqrt(np.maximum(weights, 1).astype(float))
    return rows.where(F.size("terms") > 0).mapInArrow(
        partial(_search, queries=queries * weights, scale=scale, documents=documents, length=length, k=k),
        "query int, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """Rank the documents of a corpus for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits (every non-ASCII character counts as
    a letter), A-Z lower-cased.  Rare terms weigh more, repeats in a document
    add less and less, and long documents are held back.  Only scores above 0
    count; equal ones rank by ascending ``doc_id``, rows without one last.
    Repeated rows of ``docs`` rank side by side.  Repeated items count once; items
    that share an id but not a text are ranked apart.  Null and empty texts match nothing.
    Items are searched in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    count, chars = items.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = 1 + count // BLOCK_ITEMS + chars // BLOCK_CHARS
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        ranked = _search_block(docs, rows, k).withColumn("rank", F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"query int, item_id {kind}")
        found = found.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return found
