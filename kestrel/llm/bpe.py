"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

An automaton over the vocabulary finds every token that ends at a position of
a word.  Exactly one of them is the last token of that prefix's encoding: the
one that the merge rules leave standing next to the last token of what comes
before it.  Storing that token for every prefix makes encoding linear in the
word, whatever its length; following the stored tokens back gives the ids.

Texts are read as the vocabulary file says: special tokens first, then NFC,
white space, lower case and the split into words.

Tables are encoded slice by slice.  The different short words of a slice are
merged side by side, one merge of each word at a time, and nothing is kept
from one slice to the next, so a worker's memory does not grow with the words
it meets.  An encoder that gets single texts remembers the ids of words and of
white-space-free chunks, up to a fixed number of each; those used last stay longest.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kestrel.llm.arrays import pieces, utf8

WORD_END = "</w>"
#: Stands for the word end in the automaton; no byte of a text is written so.
END = "\n"
#: str.split() also cuts at these, which are no white space to the vocabulary's patterns.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words, chunks and pairs that a worker remembers, and the most characters of one: together they bound its memory.
REMEMBERED_WORDS, REMEMBERED_CHUNKS, REMEMBERED_PAIRS, REMEMBERED_LENGTH = 600_000, 500_000, 300_000, 32
NEVER = 1 << 60
#: Bytes of text that are encoded together.
SLICE_BYTES = 1 << 22
#: Words of up to so many bytes are merged side by side, in arrays of these widths; longer ones go through the automaton.
WIDTHS = (4, 8, 12, 16, 32)
#: Stands before a special token in a list of words, and between chunks; no word has white space.
MARK = "\n"
#: The split into words that `WordPairEncoder.split_texts` does on bytes; other patterns go through the regex alone.
ENGLISH_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, DIGIT, OTHER, WIDE = range(5)
#: What each byte is to that pattern; a chunk with a wide one is left to the regex.
KIND = np.full(256, WIDE, np.uint8)
KIND[:128] = OTHER
KIND[[*range(9, 14), 32]] = SPACE
KIND[[*range(65, 91), *range(97, 123)]] = LETTER
KIND[48:58] = DIGIT
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class Remembered(dict):
    """The results of a function for short strings; when half full, what was not asked for since the last time goes."""

    def __init__(self, function: Callable[[str], bytes], size: int):
        super().__init__()
        self.function, self.size, self.older = function, size, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.size // 2:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class WordPairEncoder:
    """Encodes and decodes with a byte-level vocabulary whose words carry an end mark."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in [*vocabulary.items(), *special.items()]:
            self.strings[i] = token
        self.special = special
        self.special_pattern = re.compile("(" + ("|".join(map(re.escape, special)) or "(?!)") + ")")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern, self.marked_pattern = regex.compile(pattern), regex.compile(f"{MARK}|{pattern}")
        self.english = pattern == ENGLISH_SPLIT
        self.characters = dict(enumerate(byte_characters()))
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            self.rank[left, right] = rank
            self.halves.setdefault(vocabulary[a + b], (left, right))
        self._index_pairs(np.array([vocabulary[a + b] for a, b in merges], np.int32))
        ends = [c + WORD_END for c in self.characters.values()]
        self.byte_ids = np.array([[vocabulary.get(c, -1) for c in kind] for kind in (self.characters.values(), ends)], np.int32)
        self.automaton = ahocorasick.Automaton()
        self.length = [0] * len(self.strings)
        for token, i in vocabulary.items():
            spelled = token[:-len(WORD_END)] + END if token.endswith(WORD_END) else token
            if len(spelled.rstrip(END)) == 1 or i in self.halves:  # others can't come out of merging
                self.length[i] = len(spelled)
                self.automaton.add_word(spelled, i)
        self.automaton.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.fits: dict[int, bool] = {}
        self.words = Remembered(self.encode_word, REMEMBERED_WORDS)
        self.chunks = Remembered(self.encode_chunk, REMEMBERED_CHUNKS)

    def _index_pairs(self, merged: np.ndarray) -> None:
        """Hash tables from pairs of tokens to ranks; ``merged`` has the token that each rank makes."""
        self.nothing, self.merged = len(self.strings), merged
        self.pair_keys = np.full(len(merged) + 1, np.iinfo(np.uint64).max)  # the last one stands for all other pairs
        for (left, right), rank in self.rank.items():
            self.pair_keys[rank] = left * (self.nothing + 1) + right
        self.tables, waiting = [], np.array([*self.rank.values()], np.int32)
        while len(waiting):  # pairs that meet in a slot go on to another table
            bits = max(8, (16 * len(waiting)).bit_length())
            table = np.full(1 << bits, len(merged), np.int32)
            slots = self._slots(self.pair_keys[waiting], bits, len(self.tables))
            table[slots] = waiting
            self.tables.append((bits, table))
            waiting = waiting[table[slots] != waiting]

    @staticmethod
    def _slots(keys: np.ndarray, bits: int, number: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * number * 0x632BE59BD9B4E019 & (1 << 64) - 1)) >> np.uint64(64 - bits)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges; the number of ranks if it never does."""
        keys = left.astype(np.uint64) * np.uint64(self.nothing + 1) + right.astype(np.uint64)
        ranks = np.full(keys.shape, len(self.merged), np.int32)
        for number, (bits, table) in enumerate(self.tables):
            found = table[self._slots(keys, bits, number)]
            np.copyto(ranks, found, where=self.pair_keys[found] == keys)
        return ranks

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Merge every row of tokens, always the pair of least rank next; rows are filled up with ``nothing``."""
        done, rows, never = np.empty_like(ids), np.arange(len(ids)), len(self.merged)
        ranks, column = self._ranks(ids[:, :-1], ids[:, 1:]), np.arange(ids.shape[1] - 1)
        while len(rows):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), best]
            going = rank < never
            if not going.all():
                done[rows[~going]] = ids[~going]
                rows, ids, ranks, best, rank = (x[going] for x in (rows, ids, ranks, best, rank))
            line, later = np.arange(len(rows)), column > best[:, None]
            ids[line, best] = self.merged[rank]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = self.nothing
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = never
            ranks[line, best] = self._ranks(ids[line, best], ids[line, best + 1])
            inner = np.flatnonzero(best)
            before = best[inner] - 1
            ranks[inner, before] = self._ranks(ids[inner, before], ids[inner, before + 1])
        return done

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words, where each word's ids begin, and their number."""
        data, offsets = utf8(words)
        size, begins = np.diff(offsets), offsets[:-1]
        ids, counts = np.zeros(len(data), np.uint32), np.zeros(len(words), np.int64)
        special = np.zeros(len(words), bool)
        special[size > 0] = data[begins[size > 0]] == ord(MARK)
        for narrower, width in zip((0, *WIDTHS), WIDTHS):
            rows = np.flatnonzero((size > narrower) & (size <= width) & ~special)
            column = np.arange(width)
            inside = column < size[rows, None]
            place = begins[rows, None] + column
            last = (column == size[rows, None] - 1).astype(np.int8)
            found = np.where(inside, self.byte_ids[last, data[np.minimum(place, len(data) - 1)]], np.int32(self.nothing))
            found = self._merge(found)
            kept = found != self.nothing
            ids[place[kept]] = found[kept]
            counts[rows] = kept.sum(axis=1)
        for row in np.flatnonzero((size > WIDTHS[-1]) | special).tolist():
            word = words[row].as_py()
            found = [self.special[word[1:]]] if special[row] else np.frombuffer(self.encode_word(word), "<u4")
            ids[begins[row]:begins[row] + len(found)] = found
            counts[row] = len(found)
        return ids, begins, counts

    @staticmethod
    def _lowered(text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        # At the end of a word str.lower() gives this letter another form.
        return "".join([c.lower() for c in text]) if "Σ" in text else text.lower()

    def split(self, text: str) -> list[str]:
        """The words of a whole text, and its special tokens after a mark."""
        return [word for part in self.special_pattern.split(text)
                for word in ([MARK + part] if part in self.special else self.word_pattern.findall(self._lowered(part)))]

    def split_texts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of many texts one after another, and the n + 1 offsets of the texts."""
        data, offsets = utf8(texts)
        whole = data.tobytes()
        if not self.english or any(token.encode() in whole for token in self.special):
            found = [self.split(text or "") for text in texts.to_pylist()]
            return pa.array([w for part in found for w in part], pa.large_string()), np.cumsum([0, *map(len, found)])
        data, offsets = np.insert(data, offsets[1:], ord(MARK)), offsets + np.arange(len(offsets))
        kind = KIND[data]
        wide, odd = np.flatnonzero(kind == WIDE), ()
        if len(wide):
            spaces = np.flatnonzero(kind == SPACE)
            after = spaces.searchsorted(wide)
            after = after[np.diff(after, prepend=-1) > 0]
            odd, ends = np.where(after > 0, spaces[after - 1] + 1, 0), spaces[after]
            inside = np.zeros(len(data), np.int8)
            inside[odd] = 1
            inside[ends] -= 1
            inside = np.cumsum(inside, dtype=np.int8).view(bool)
            kind[inside] = SPACE
            inside[ends] = True
            chunks = data.copy()
            chunks[ends] = ord(MARK)
            chunks = chunks[inside].tobytes().decode()
        data = LOWER[data]
        used = kind != SPACE
        start = used & (kind == DIGIT)
        start[1:] |= used[1:] & (kind[1:] != kind[:-1])
        start[:1] |= used[:1]
        quote = np.flatnonzero((data == ord("'")) & start)
        quote = quote[kind[quote + 1] == LETTER]
        one, two = data[quote + 1], data[quote + 2]
        short = np.isin(one, list(b"stmd"))
        long = np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quote[short | long] + 1] = False
        rest = np.concatenate([quote[short] + 2, quote[long] + 3])
        start[rest] |= kind[rest] == LETTER
        places, data = np.flatnonzero(start), data[used]
        begins = np.append(np.cumsum(used)[places] - 1, len(data))
        words = pa.Array.from_buffers(pa.large_string(), len(places), [None, pa.py_buffer(begins), pa.py_buffer(data)])
        if len(odd):
            found = pa.array(self.marked_pattern.findall(self._lowered(chunks)), pa.large_string())
            mark = pc.equal(found, MARK).to_numpy(zero_copy_only=False)
            places = np.concatenate([places, odd[np.cumsum(mark)[~mark]]])
            order = places.argsort(kind="stable")
            places = places[order]
            words = pa.concat_arrays([words, found.filter(pa.array(~mark))]).dictionary_encode().take(pa.array(order))
        return words, places.searchsorted(offsets)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts one after another, and the n + 1 offsets of the texts."""
        words, ends = self.split_texts(texts)
        words = words.dictionary_encode()
        ids, begins, counts = self.encode_words(words.dictionary)
        which = words.indices.to_numpy()
        length = counts[which]
        offsets = np.concatenate([[0], np.cumsum(length)])
        place = np.arange(offsets[-1]) + np.repeat(begins[which] - offsets[:-1], length)
        return ids[place], offsets[ends]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at one edge of a token while it is merged, each with the rank that ends it."""
        if (token, side) not in self.edges:
            pieces_, until, piece = [], NEVER, token
            while True:
                pieces_.append((piece, until))
                if piece not in self.halves:
                    break
                until, piece = self.rank[self.halves[piece]], self.halves[piece][side]
            self.edges[token, side] = pieces_
        return self.edges[token, side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side: no merge across them comes before their own."""
        fits = True
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    fits = False
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        self.fits[left << 32 | right] = fits
        return fits

    def encode_word(self, word: str) -> bytes:
        """Ids of one word of the split, by its prefixes' last tokens."""
        spelled = word.encode().decode("latin-1").translate(self.characters) + END
        last = [-1] * len(spelled)
        length, fits = self.length, self.fits
        for at, token in self.automaton.iter(spelled):
            if last[at] < 0:
                start = at - length[token]
                if start < 0:
                    last[at] = token
                elif (before := last[start]) >= 0:
                    known = fits.get(before << 32 | token)
                    if known or known is None and self.compatible(before, token):
                        last[at] = token
        ids, end = [], len(spelled) - 1
        while end >= 0:
            ids.append(last[end])
            end -= length[last[end]]
        return struct.pack(f"<{len(ids)}I", *ids[::-1])

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space."""
        if chunk.isascii():
            chunk = chunk.lower()
        else:
            chunk = "".join([c.lower() for c in unicodedata.normalize("NFC", chunk)])
        return b"".join(map(self.words.__getitem__, self.word_pattern.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        ids = []
        special = any(token in text for token in self.special)
        for part in self.special_pattern.split(text) if special else [text]:
            if part in self.special:
                ids.append(struct.pack("<I", self.special[part]))
            else:
                odd = any(c in part for c in SEPARATORS)
                ids += map(self.chunks.__getitem__, regex.split(r"\s+", part) if odd else part.split())
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The tokens as the vocabulary writes them, with a space between; the file names no other decoder."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, WordPairEncoder] = {}


def worker_encoder(definition: str) -> WordPairEncoder:
    """One encoder for each vocabulary and Python worker, so that tasks share what it remembers."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordPairEncoder(definition)
    return _ENCODERS[definition]


def read_definition(spark: SparkSession, path: str | None = None) -> str:
    """The vocabulary file's text; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, decode: bool = True) -> DataFrame:
    """Encode every whole ``text`` and, unless ``decode`` is false, decode the ids again.

    Returns the other columns of ``docs`` with ``n_tokens`` (long), ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded`` (string, null if not asked for); columns
    that had these names are replaced.  A null text counts as empty and has
    no ids.  Rows, repeated ones too, stay as they are; an empty table gives
    an empty table.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_file))
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "ids", "decoded")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        strings = pa.array(encoder.strings)
        for batch in pieces(batches, limit=SLICE_BYTES):
            ids, offsets = encoder.encode_texts(batch.column("text"))
            data = ids.astype("<u4", copy=False)
            found = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(offsets * 4), pa.py_buffer(data)])
            decoded = pa.nulls(batch.num_rows, pa.string())
            if decode:
                tokens = pa.LargeListArray.from_arrays(offsets, strings.take(pa.array(ids)))
                decoded = pc.binary_join(tokens, " ").cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(offsets)), found.cast(pa.binary()), decoded], names=schema.names)

    return docs.select(*kept, "text").mapInArrow(encode, schema)
