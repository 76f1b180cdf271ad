"""Packing tokenised documents into fixed-length training sequences.

Vector bin packing: every sequence has room for so many tokens, segments and
loss-bearing tokens. The open sequence takes the waiting piece whose demand has the
largest dot product with the room left; where none fits whole, the longest is cut to
fill the gap. Each task packs its own stream of documents through a bounded pool, so
nothing is shuffled. What is left at a task's end goes into sequences whose length is a
power of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm.words import LOWER, NOT_LETTER, hash_spans, text_bytes, text_slices, word_spans
from hydrorank.sources.tables import table_path

#: ASCII signs: neither letters, digits nor white space.
SIGN = np.array([0x20 < b < 0x7F and not chr(b).isalnum() for b in range(256)])
#: Documents that wait in a task's pool at a time.
POOL = 512


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class Encoder:
    """Token ids of texts, each distinct word encoded once and remembered.

    For tokenizers that ignore case, drop white space and never join a letter with a sign
    behind it: a text's ids are then those of its words in a row. Remembered words live in
    fixed-size tables (a newer word may push out an older one, which is then encoded anew).
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 22):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.slots = Tokenizer.from_str(tokenizer_json), slots
        self._forget()

    def _forget(self) -> None:
        self.word, self.start, self.length = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int64), np.zeros(self.slots, np.int32)
        self.ids, self.used = np.zeros(self.slots, np.uint32), 0

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of new words; their places in ``self.ids``."""
        found = []
        for at in range(0, len(words), 10_000):
            found += [x.ids for x in self.tokenizer.encode_batch_fast(words[at : at + 10_000], add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        start = self.used + np.cumsum(length) - length
        self.used += int(length.sum())
        if self.used > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(self.used, np.uint32)])
        self.ids[self.used - int(length.sum()) : self.used] = np.fromiter(chain.from_iterable(found), np.uint32)
        return start, length

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids before each text (nulls are empty)."""
        data, offsets = text_bytes(texts)
        cuts = None
        if b"<|" not in data.tobytes():  # no special token, whose case and signs count
            data = LOWER[data]
            cuts = np.flatnonzero(~NOT_LETTER[data[:-1]] & (data[:-1] < 0x80) & SIGN[data[1:]]) + 1
        starts, ends, before = word_spans(data, offsets, cuts=cuts)
        words = hash_spans(data, starts, ends)
        if self.used > 16 * self.slots:
            self._forget()
        slot = (words % np.uint64(self.slots)).astype(np.int64)
        start, length = self.start[slot], self.length[slot].astype(np.int64)
        new = np.flatnonzero(self.word[slot] != words)
        if len(new):
            _, first, same = np.unique(words[new], return_index=True, return_inverse=True)
            at, raw = new[first], data.tobytes()
            begin, size = self._learn([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            start[new], length[new] = begin[same], size[same]
            self.word[slot[at]], self.start[slot[at]], self.length[slot[at]] = words[at], begin, size
        total = np.concatenate([[0], np.cumsum(length)])
        return self.ids[np.repeat(start - total[:-1], length) + np.arange(total[-1])], total[before]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(tokenizer_json)


def split(ids: np.ndarray, before: np.ndarray) -> Iterator[bytes]:
    """Each text's ids as little-endian unsigned 32-bit bytes."""
    raw = ids.astype("<u4").tobytes()
    return (raw[4 * a : 4 * b] for a, b in zip(before[:-1].tolist(), before[1:].tolist()))


def pack_stream(documents: Iterator[tuple[object, bytes, int]], limits: Limits) -> Iterator[tuple]:
    """Place (key, ids, number of leading ids without loss) into sequences.

    Yields (key, start, length, ids of the piece, ids of the document, sequence, offset).
    """
    full = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pool: list[list] = []  # key, ids, start, free of loss until
    need = np.zeros((0, 3))
    sequence, more = 0, True
    while True:
        while more and len(pool) < POOL:
            item = next(documents, None)
            more = item is not None
            if more:
                key, ids, free = item
                pool.append([key, ids, 0, free])
                n = len(ids) // 4
                if len(pool) > len(need):
                    need = np.vstack([need, np.zeros((max(16, len(need)), 3))])
                need[len(pool) - 1] = n, 1, max(0, n - free)
        if not pool:
            return
        left = full.copy()
        waiting = int(need[: len(pool), 0].sum())
        if waiting < limits.tokens:
            left[0] = 1 << (waiting.bit_length() - 1)
        offset = 0
        while pool and left[0] >= 1 and left[1] >= 1:
            demand = need[: len(pool)]
            fits = (demand <= left).all(1)
            if fits.any():
                j = int(np.where(fits, demand @ (left / full / full), -1).argmax())
            else:
                j = int(demand[:, 0].argmax())
            key, ids, start, free = pool[j]
            length = int(min(demand[j, 0], left[0], max(0, free - start) + left[2]))
            if not length:
                break
            yield key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset
            loss = max(0, start + length - max(start, free))
            offset += length
            left -= length, 1, loss
            if length == demand[j, 0]:
                pool[j], need[j] = pool[-1], need[len(pool) - 1]
                pool.pop()
            else:
                pool[j][2] += length
                need[j] -= length, 0, loss
        sequence += 1


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, limits: Limits = Limits(),
                   id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None) -> DataFrame:
    """Pieces of all documents with their place in packed sequences.

    A document is the ids of its prompt (which bear no loss), of its text and ``end_id``.
    Columns: the id, ``start`` and ``length`` of the piece in its document, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (unique over all
    tasks) and ``offset`` there. Null texts count as empty, so they still bring their end
    id; null and repeated document ids are kept as they are; an empty table gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = int(end_id).to_bytes(4, "little")
    columns = {"_id": F.col(id_column), "_text": F.col(text_column)}
    if prompt_column:
        columns["_prompt"] = F.col(prompt_column)
    source = docs.select(*(c.alias(name) for name, c in columns.items()))
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(shared.value).encode, TaskContext.get().partitionId() << 40
        kind = None

        def documents() -> Iterator[tuple[object, bytes, int]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("_id").type
                for part in text_slices(batch, "_text"):
                    prompts = split(*encode(part["_prompt"])) if prompt_column else repeat(b"")
                    for key, prompt, ids in zip(part["_id"].to_pylist(), prompts, split(*encode(part["_text"]))):
                        yield key, prompt + ids + end, len(prompt) // 4

        rows, size = [], 0

        def out() -> pa.RecordBatch:
            key, start, length, ids, total, sequence, offset = zip(*rows)
            longs = [pa.array(x, pa.int64()) for x in (start, length, total, [first + s for s in sequence], offset)]
            return pa.RecordBatch.from_arrays([pa.array(key, kind), *longs[:2], pa.array(ids, pa.binary()), *longs[2:]], names=names)

        for piece in pack_stream(documents(), limits):
            rows.append(piece)
            size += len(piece[3])
            if size > 4 << 20:
                yield out()
                rows, size = [], 0
        if rows:
            yield out()

    id_type = docs.schema[id_column].dataType.simpleString()
    return source.mapInArrow(pack, f"`{id_column}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder`` (TOKENIZER_DIR unless given)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack(docs: DataFrame) -> DataFrame:
    """Documents in sequences of 2048 tokens of the lower-case word vocabulary, each closed by id 1."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in packed sequences, its ids as a checksum."""
    pieces = pack(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
