"""Language-model scores of documents by cross-entropy difference.

Two bigram models, one of the target texts and one of all texts, are smoothed
alike, so a token's two losses differ only by the texts that the models have
seen.  A document's score is the mean difference: above 0 it reads more like
the target than like the corpus.

Every word and every bigram is counted and kept.  The counts lie in the shared
folder, in files by hash range whose number follows the corpus.  Texts are read
in slices.  A slice names each of its words and bigrams once, so a frequent one
weighs no more than a rare one when they are dealt by hash, and gets back their
counts in a file of its own.  Where the corpus itself is scored, its slices name
their keys only once: they are answered as soon as they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import mix, pieces, words
from kestrel.session import run_dir

BIGRAM_WEIGHT = 0.7
SMOOTHING = 0.5
#: Bytes of text in a slice, and for each hash range: a task's memory follows the larger one.
SLICE_BYTES, RANGE_BYTES = 1 << 22, 1 << 24
LEAST_RANGES = 32
#: Stands before the first word of a text.  Keys of words are even, those of bigrams odd.
BEGIN = np.uint64(0)
_REQUEST = "part int, slice int, range int, target boolean, keys binary, counts binary"


@dataclass
class DifferenceModel:
    """Where the counts lie, and the number of tokens (target, all) and of different words."""

    folder: str
    log_ranges: int
    tokens: np.ndarray
    n_words: int

    def losses(self, counts: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Losses of tokens under both models, from the counts of their words, of the words before and of both together."""
        chance = (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.n_words + 1))
        return -np.log(BIGRAM_WEIGHT * pairs / np.maximum(before, 1) + (1 - BIGRAM_WEIGHT) * chance)


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed planes of bytes, so that leading zeros take no room."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _save(folder: str, name: str, columns: dict[str, np.ndarray]) -> None:
    """Write a file that appears under its name once it is whole."""
    system, root = _place(folder)
    draft = f"{root}/{name}.{TaskContext.get().taskAttemptId()}"
    pq.write_table(pa.table(columns), draft, filesystem=system, compression="zstd", use_dictionary=["target", "all"],
                   column_encoding={"keys": "DELTA_BINARY_PACKED"} if "keys" in columns else None)
    system.move(draft, f"{root}/{name}")


def _load(folder: str, name: str) -> dict[str, np.ndarray]:
    system, root = _place(folder)
    if system.get_file_info(f"{root}/{name}").type != fs.FileType.File:
        return {"keys": np.empty(0, np.uint64), "target": np.empty(0, np.uint32), "all": np.empty(0, np.uint32)}
    with system.open_input_file(f"{root}/{name}") as file:
        table = pq.ParquetFile(file).read()
    return {c: table.column(c).to_numpy() for c in table.column_names}


def token_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words, then of the texts' beginnings, then of the bigrams; the texts' offsets; their first words."""
    hashes, offsets = words(column)
    hashes = hashes << np.uint64(1)
    firsts = offsets[:-1][np.diff(offsets) > 0]
    before = np.roll(hashes, 1)
    before[firsts] = BEGIN
    pairs = mix(before * np.uint64(0x9FB21C651E98DF25) + hashes) | np.uint64(1)
    return np.concatenate([hashes, np.full(len(firsts), BEGIN), pairs]), offsets, firsts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    return enumerate(pieces(batches, limit=SLICE_BYTES))


def _requests(batches: Iterator[pa.RecordBatch], log_ranges: int, target: bool) -> Iterator[pa.RecordBatch]:
    """The different keys of each slice in order, as differences, with their counts there, one row for each hash range."""
    part = TaskContext.get().partitionId()
    for number, batch in _slices(batches):
        keys, counts = np.unique(token_keys(batch.column("text"))[0], return_counts=True)
        ends = np.searchsorted(keys >> np.uint64(64 - log_ranges), np.arange(1 + (1 << log_ranges), dtype=np.uint64))
        rows = [(part, number, i, target, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                ["part", "slice", "range", "target", "keys", "counts"])


def _range_counts(batches: Iterator[pa.RecordBatch]) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The requests of one hash range, its different keys, the place of every requested key there, and both counts."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return rows, *[np.empty(0, np.int64)] * 4
    found = [np.cumsum(_unpacked(r["keys"]), dtype=np.uint64) for r in rows]
    counts = np.concatenate([_unpacked(r["counts"]) for r in rows])
    ours = np.repeat([r["target"] for r in rows], [len(keys) for keys in found])
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    target, every = (np.bincount(at, np.where(ours == side, counts, 0), len(keys)).astype(np.int64) for side in (True, False))
    return rows, keys, at, target, every


def _word_sums(keys: np.ndarray, target: np.ndarray, every: np.ndarray) -> list[int]:
    """Tokens (target, all) and number of words of a hash range."""
    word = (keys & np.uint64(1) == 0) & (keys != BEGIN)
    return [int(x) for x in (target[word].sum(), every[word].sum(), word.sum())]


def _add_up(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Save the counts of one hash range; returns its tokens and number of words."""
    rows, keys, _, target, every = _range_counts(batches)
    if rows:
        _save(folder, f"range-{rows[0]['range']}", {"keys": keys, "target": target, "all": every})
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in _word_sums(keys, target, every)], ["target", "all", "words"])


def _add_up_and_answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of one hash range for each slice of the corpus that names its keys; the sums stand in the first row."""
    rows, keys, at, target, every = _range_counts(batches)
    sums, end = _word_sums(keys, target, every) if rows else [], 0
    for row in rows:
        begin, end = end, end + int.from_bytes(row["keys"][:8], "little") // 8
        own = at[begin:end]
        counts = None if row["target"] else _packed(np.concatenate([target[own], every[own]]))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([row[c]], pa.int32()) for c in ("part", "slice", "range")), pa.array([counts], pa.binary()),
             *(pa.array([x], pa.int64()) for x in sums)], ["part", "slice", "range", "counts", "target", "all", "words"])
        sums = [0, 0, 0]


def _new_folder(docs: DataFrame, name: str) -> str:
    folder = run_dir(docs.sparkSession, name)
    system, root = _place(folder)
    system.create_dir(root, recursive=True)
    return folder


def _dealt(docs: DataFrame, target: DataFrame) -> tuple[DataFrame, int]:
    """The keys of all ``docs`` and of the ``target`` texts by hash range, and log2 of the number of ranges."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    log_ranges = (max(LEAST_RANGES, size // RANGE_BYTES) - 1).bit_length()
    count = lambda texts, ours: texts.mapInArrow(lambda rows: _requests(rows, log_ranges, ours), _REQUEST)
    return count(docs, False).union(count(target, True)).repartitionById(1 << log_ranges, F.col("range")), log_ranges


def _model(folder: str, log_ranges: int, sums: DataFrame) -> DifferenceModel:
    total = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("target", "all", "words"))).first()
    return DifferenceModel(folder, log_ranges, np.array(total[:2]), total[2])


def fit_difference(docs: DataFrame, target: DataFrame) -> DifferenceModel:
    """Count the words and bigrams of all ``docs`` and of the ``target`` texts, which should be some of them."""
    folder = _new_folder(docs, "difference-model")
    dealt, log_ranges = _dealt(docs.select("text"), target.select("text"))
    return _model(folder, log_ranges, dealt.mapInArrow(lambda rows: _add_up(rows, folder), "target long, all long, words long"))


def _answer(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The counts of the keys that slices ask for; 0 for those never seen."""
    known = None
    for batch in batches:
        for row in batch.to_pylist():
            known = known or _load(folder, f"range-{row['range']}")
            keys = np.cumsum(_unpacked(row["keys"]), dtype=np.uint64)
            at = np.searchsorted(known["keys"], keys)
            there = at < len(known["keys"])
            there[there] = known["keys"][at[there]] == keys[there]
            found = np.zeros((2, len(keys)), np.int64)
            found[:, there] = known["target"][at[there]], known["all"][at[there]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[c]], pa.int32()) for c in ("part", "slice", "range")]
                + [pa.array([_packed(found.ravel())], pa.binary())], ["part", "slice", "range", "counts"])


def _collect(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Save the answers to each slice, which come in the order of its keys."""
    now, parts = None, []

    def finish() -> None:
        if parts:
            target, every = np.concatenate(parts, axis=1)
            _save(folder, f"slice-{now[0]}-{now[1]}", {"target": target, "all": every})

    for batch in batches:
        for row in batch.to_pylist():
            if (row["part"], row["slice"]) != now:
                finish()
                now, parts = (row["part"], row["slice"]), []
            parts.append(_unpacked(row["counts"]).astype(np.int64).reshape(2, -1))
    finish()
    yield pa.RecordBatch.from_arrays([pa.array([len(parts)], pa.int64())], ["n"])


def _deliver(answers: DataFrame, folder: str) -> None:
    """Bring the counts of every hash range back to the slices that asked for them."""
    answers.repartition("part", "slice").sortWithinPartitions("part", "slice", "range").mapInArrow(
        lambda rows: _collect(rows, folder), "n long").agg(F.sum("n")).collect()


def score_documents(docs: DataFrame, model: DifferenceModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, the mean loss under each model and ``score``, the background's loss less the target's.

    A text without words has no tokens, and losses and score 0.  Repeated rows
    stay.  ``docs`` is read twice and has to give its rows in the same order, as a stored table does.
    """
    folder = _new_folder(docs, "difference-counts")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    asked = texts.mapInArrow(lambda rows: _requests(rows, model.log_ranges, False), _REQUEST).drop("target", "counts")
    _deliver(asked.repartitionById(1 << model.log_ranges, F.col("range")).mapInArrow(
        lambda rows: _answer(rows, model.folder), "part int, slice int, range int, counts binary"), folder)
    return _scored(texts, model, folder)


def score_corpus(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The scores that `score_documents` gives to the texts that the model was fitted on, with the keys dealt only once.

    ``docs`` has to give its rows in the same order each time, as a stored table does.
    """
    folder, stored = _new_folder(docs, "difference-counts"), run_dir(docs.sparkSession, "difference-answers")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    dealt, log_ranges = _dealt(texts, target.select("text"))
    layout = "part int, slice int, range int, counts binary, target long, all long, words long"
    dealt.mapInArrow(_add_up_and_answer, layout).write.option("compression", "none").parquet(stored)
    answers = docs.sparkSession.read.schema(layout).parquet(stored)
    _deliver(answers.where("counts is not null").select("part", "slice", "range", "counts"), folder)
    return _scored(texts, _model(folder, log_ranges, answers), folder)


def _scored(texts: DataFrame, model: DifferenceModel, folder: str) -> DataFrame:
    """Scores of the texts whose slices have their counts in ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in _slices(batches):
            found, offsets, firsts = token_keys(batch.column("text"))
            keys, at = np.unique(found, return_inverse=True)
            known = _load(folder, f"slice-{part}-{number}")
            if len(known["all"]) != len(keys):
                raise RuntimeError("the documents changed between counting and scoring; write them to a table first")
            n = int(offsets[-1])
            own, pairs = at[:n], at[len(at) - n:]
            before = np.roll(own, 1)
            before[firsts] = at[n] if n else 0
            counts = np.stack([known["target"], known["all"]], axis=1)
            sums = np.concatenate([np.zeros((1, 2)), np.cumsum(model.losses(counts[own], counts[before], counts[pairs]), axis=0)])
            size = np.diff(offsets)
            mean = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), *map(pa.array, (mean[:, 0], mean[:, 1], mean[:, 1] - mean[:, 0]))],
                ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return texts.mapInArrow(run, "doc_id long, n_tokens long, target_loss double, background_loss double, score double")
