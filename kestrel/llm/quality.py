"""Document quality scores from random Fourier features and ridge regression.

Each text is described by a few statistics of its characters and words.
Random Fourier features of these approximate a Gaussian kernel, so that a
linear model over them is a kernel model whose size is fixed.  Tasks sum the
normal equations of their rows; the sums are all that leaves them, and they
are kept by fold, which gives every fold's held-out solution by subtraction.
Held-out margins of all labelled rows then calibrate the scores by isotonic
regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.arrays import pieces, span_hashes, running_hash, utf8, word_spans
from kestrel.session import checkpoint

THRESHOLD = 0.3
FOURIER_FEATURES = 256
RIDGE = 1e-2
FOLDS = 4
SUM_TASKS = 16
N_STATISTICS = 14

#: Classes of bytes: 0 white space, 1 lower case and non-ASCII letters, 2 upper case, 3 digits,
#: 4 sentence marks, 5 other marks, 6 control characters.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[:32] = 6
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123] = 1
_CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in ".,;:!?'\"-()"]] = 4


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each whole text; all are 0 for a null or empty one."""
    data, offsets = utf8(column)
    n = len(offsets) - 1
    kind = _CLASS[data]
    text = np.repeat(np.arange(n), np.diff(offsets))
    size = np.maximum(np.diff(offsets), 1)
    counts = np.bincount(text * 7 + kind, minlength=7 * n).reshape(n, 7)
    starts, ends = word_spans((kind != 0).view(np.uint8), offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(owner, minlength=n)
    each = np.maximum(words, 1)
    length = (ends - starts).astype(float)
    share = lambda flag: np.bincount(owner, flag, n) / each
    sums = np.concatenate([[0], np.cumsum(kind >= 4)])
    hashes = span_hashes(running_hash(data), starts, ends)
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    mean = share(length)
    long_text = np.log1p(words)
    return np.column_stack([
        counts[:, 1:] / size[:, None],
        np.log1p(mean), np.log1p(share(length ** 2)), long_text, share(again),
        share(sums[ends] - sums[starts] >= 2), share(kind[starts] == 2),
        share((kind[ends - 1] == 5) | (kind[ends - 1] == 6)),
        share(length > 30)])


@dataclass
class QualityModel:
    """Scores texts in any task; its size doesn't depend on the number of labels."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    margins: np.ndarray
    levels: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        margin = fourier(statistics, self.centre, self.scale) @ self.weights
        return np.interp(margin, self.margins, self.levels)


def fourier(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel over the standardised statistics, and a constant."""
    random = np.random.default_rng(17)
    d = len(centre)
    frequencies = random.normal(0, 1 / np.sqrt(d), (d, FOURIER_FEATURES))
    shifts = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    z = np.clip((statistics - centre) / scale, -8, 8) @ frequencies + shifts
    return np.column_stack([np.cos(z) * np.sqrt(2 / FOURIER_FEATURES), np.ones(len(z))])


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing steps of least squares through points sorted by x, as the centre and level of each step."""
    steps: list[list[float]] = []
    for a, b, w in zip(x, y, weight):
        steps.append([a * w, b * w, w])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            top = steps.pop()
            steps[-1] = [p + q for p, q in zip(steps[-1], top)]
    total = np.array(steps)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum, from which nothing is ever learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labelled texts outside the held-out fifth.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values and null
    are no labels; repeated rows count again).  Without any label every score is 0.5; where all labels
    agree, it is that label.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    known = known.where(~held_out()).withColumn("fold", (F.crc32(F.col("doc_id").cast("string")) % 5 - 1).cast("int"))
    rows = checkpoint(statistics_table(docs).join(known, "doc_id").select("fold", "label", "statistics"))
    columns = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    summary = rows.agg(F.count("*"), F.avg("label"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    n, rate = summary[0], summary[1]
    if not n or rate in (0.0, 1.0):
        level = 0.5 if not n else rate
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FOURIER_FEATURES + 1),
                            np.zeros(1), np.array([level]))
    centre = np.array(summary[2:2 + N_STATISTICS])
    scale = np.maximum(np.array(summary[2 + N_STATISTICS:]), 1e-3)
    size = FOURIER_FEATURES + 1

    def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
        return fourier(values, centre, scale), batch.column("label").to_numpy(), batch.column("fold").to_numpy()

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            x, y, fold = features(batch)
            for k in range(FOLDS):
                own = x[fold == k]
                sums[k, :, :size] += own.T @ own
                sums[k, :, size] += own.T @ y[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array(range(FOLDS), pa.int32()), pa.array([s.tobytes() for s in sums])],
                                         ["fold", "sums"])

    parts = rows.repartition(SUM_TASKS).mapInArrow(equations, "fold int, sums binary")
    sums = np.zeros((FOLDS, size, size + 1))
    for row in parts.toLocalIterator():
        sums[row["fold"]] += np.frombuffer(row["sums"]).reshape(size, size + 1)
    solve = lambda s: np.linalg.solve(s[:, :size] + RIDGE * np.eye(size), s[:, size])
    weights = np.array([solve(sums.sum(0) - sums[k]) for k in range(FOLDS)])

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, fold = features(batch)
            yield pa.RecordBatch.from_arrays([pa.array(np.round((x * weights[fold]).sum(1), 3)), pa.array(y)],
                                             ["margin", "label"])

    points = rows.mapInArrow(margins, "margin double, label double").groupBy("margin").agg(
        F.avg("label").alias("label"), F.count("*").alias("n")).toPandas().sort_values("margin")
    knots, levels = isotonic(*(points[c].to_numpy(float) for c in ("margin", "label", "n")))
    return QualityModel(centre, scale, solve(sums.sum(0)), knots, levels)


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(
                    np.arange(0, values.size + 1, N_STATISTICS, np.int32), values.ravel())], ["doc_id", "statistics"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` with ``score``, the calibrated chance that the text is of good quality.

    Null and empty texts get a score as well.  A column named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores = shared.value.score(text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("score", T.DoubleType())])
    return docs.select(kept).mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with their columns as they are."""
    scored = score_quality(docs.withColumnRenamed("score", "_own_score"), fit_quality(docs, labels))
    return scored.where(F.col("score") >= threshold).drop("score").withColumnRenamed(
        "_own_score", "score").select(docs.columns)
