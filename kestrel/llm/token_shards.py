"""Token sequences in training order, as binary shards of fixed stride.

The token ids of each input partition are packed into sequences of equal
length, numbered from 0.  A keyed permutation of these numbers gives every
sequence its slot in the training order: a Feistel network scrambles the next
even power of two, and numbers that fall outside are scrambled again until
they lie inside.  Slots are dealt to shards by range, so a reader finds slot
s at byte ``s % per_shard * stride`` of shard ``s // per_shard``, and reads on from there.

An id takes 16 bits.  The two highest values belong to no token: one ends
documents, the other fills the last sequence of a partition.  How many
sequences there are is known only when all are packed, so they are kept in the
shared folder, compressed, before they are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrays import mix, pieces
from kestrel.session import run_dir

SEQUENCE = 2048
SHARD_SEQUENCES = 8192
ROUNDS = 4
TOKEN = np.dtype("<u2")
END_OF_TEXT, PADDING = 65535, 65534


def _codec() -> pa.Codec:
    return pa.Codec("zstd", compression_level=9)


def training_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A permutation of 0 .. n - 1 that depends on the key, at the given numbers."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & low
        for number in range(ROUNDS):
            secret = np.uint64((key * ROUNDS + number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right ^ secret) & low)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= np.uint64(n)]
    return slots.astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The partition's sequences, numbered from 0, compressed, with the first document in each."""
    part, codec = TaskContext.get().partitionId(), _codec()
    done, rest, owners = 0, np.empty(0, TOKEN), np.empty(0, np.int64)

    def ready(tokens: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        rows = tokens[:len(tokens) // length * length].reshape(-1, length)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(rows), part, np.int32)), pa.array(np.arange(done, done + len(rows))),
             pa.array(docs[:rows.size:length]), pa.array([codec.compress(row.tobytes(), asbytes=True) for row in rows], pa.binary())],
            ["part", "number", "doc_id", "tokens"])

    for batch in pieces(batches, "ids"):
        texts = pc.fill_null(batch.column("ids"), b"").to_pylist()
        counts = np.array([len(ids) // 4 for ids in texts])
        found = np.frombuffer(b"".join(texts), "<u4")
        if len(found) and found.max() >= PADDING:
            raise ValueError(f"token id {found.max()} doesn't fit into 16 bits beside the end and padding marks")
        tokens = np.concatenate([rest, np.insert(found.astype(TOKEN), np.cumsum(counts), END_OF_TEXT)])
        docs = batch.column("doc_id").fill_null(-1).to_numpy()
        owners = np.concatenate([owners, np.repeat(docs, counts + 1)])
        full = len(tokens) // length
        if full:
            yield ready(tokens, owners)
            done += full
        rest, owners = tokens[full * length:], owners[full * length:]
    if len(rest):
        yield ready(np.concatenate([rest, np.full(length - len(rest), PADDING, TOKEN)]), np.resize(owners, length))


def _deal(batches: Iterator[pa.RecordBatch], firsts: dict[int, int], n: int, key: int) -> Iterator[pa.RecordBatch]:
    """Packed sequences with their slots."""
    for batch in batches:
        if batch.num_rows:
            start = np.array([firsts[part] for part in batch.column("part").to_pylist()])
            slots = training_slots(start + batch.column("number").to_numpy(), n, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("doc_id"), batch.column("tokens")], ["slot", "doc_id", "tokens"])


def _write(batches: Iterator[pa.RecordBatch], folder: str, per_shard: int, length: int) -> Iterator[pa.RecordBatch]:
    """Write sorted sequences to their shards; a shard appears under its name once it is whole."""
    system, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    attempt, codec, stride = TaskContext.get().taskAttemptId(), _codec(), length * TOKEN.itemsize
    shard, out = -1, None

    def finish() -> None:
        if out is not None:
            out.close()
            system.move(f"{root}/{shard:08d}.{attempt}", f"{root}/{shard:08d}.bin")

    for batch in batches:
        slots = batch.column("slot").to_numpy()
        for slot, tokens in zip(slots.tolist(), batch.column("tokens").to_pylist()):
            if slot // per_shard != shard:
                finish()
                shard = slot // per_shard
                out = system.open_output_stream(f"{root}/{shard:08d}.{attempt}")
            out.write(codec.decompress(tokens, decompressed_size=stride))
        yield pa.RecordBatch.from_arrays(
            [batch.column("slot"), pa.array(slots // per_shard), pa.array(slots % per_shard * stride), batch.column("doc_id")],
            ["slot", "shard", "byte", "doc_id"])
    finish()


def write_training_order(encoded: DataFrame, folder: str, key: int = 1, length: int = SEQUENCE,
                         per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all token ids of a table to ``folder``/shards and return where each sequence went.

    ``encoded`` has ``doc_id`` and ``ids`` as `bpe.encode_documents` returns them.
    The result, also kept in ``folder``/index, has one row per sequence: its ``slot`` in the training
    order, ``shard``, first ``byte`` there, and the ``doc_id`` whose text it begins with
    (-1 where that is null).  Documents without ids leave only their end mark, repeated rows are
    written again, and an empty table gives no shard.  A repeated task writes
    the same bytes, and no partial shard is ever visible under its name.
    """
    spark = encoded.sparkSession
    stored, layout = run_dir(spark, "packed-sequences"), "part int, number long, doc_id long, tokens binary"
    encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(lambda rows: _pack(rows, length), layout).write.option(
        "compression", "none").parquet(stored)
    packed = spark.read.schema(layout).parquet(stored)
    firsts, n = {}, 0
    for part, count in sorted(map(tuple, packed.groupBy("part").count().collect())):
        firsts[part] = n
        n += count
    shards = max(1, -(-n // per_shard))
    system, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    system.create_dir(f"{root}/shards", recursive=True)
    slots = packed.mapInArrow(lambda rows: _deal(rows, firsts, n, key), "slot long, doc_id long, tokens binary")
    dealt = slots.repartitionById(shards, F.floor(F.col("slot") / per_shard).cast("int")).sortWithinPartitions("slot")
    dealt.mapInArrow(lambda rows: _write(rows, f"{folder}/shards", per_shard, length),
                     "slot long, shard long, byte long, doc_id long").write.parquet(f"{folder}/index")
    return spark.read.schema("slot long, shard long, byte long, doc_id long").parquet(f"{folder}/index")


def read_sequences(folder: str, slot: int, count: int, length: int = SEQUENCE, per_shard: int = SHARD_SEQUENCES) -> np.ndarray:
    """Up to ``count`` sequences from a slot on, in training order: one seek for each shard touched."""
    system, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    found, stride = [], length * TOKEN.itemsize
    while count > 0:
        path = f"{root}/shards/{slot // per_shard:08d}.bin"
        if system.get_file_info(path).type != fs.FileType.File:
            break
        wanted = min(count, per_shard - slot % per_shard)
        with system.open_input_file(path) as file:
            data = file.read_at(wanted * stride, slot % per_shard * stride)
        found.append(np.frombuffer(data, TOKEN).reshape(-1, length))
        slot, count = slot + wanted, count - wanted
    return np.concatenate(found) if found else np.empty((0, length), TOKEN)
