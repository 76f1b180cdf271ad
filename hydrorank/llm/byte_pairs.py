"""Byte-level BPE encoding and decoding with recursive DuckDB queries in every task.

A word starts as one row for each byte, which also names the token that follows. Each round
joins these pairs with the merge table and contracts the leftmost pair of lowest rank in every word, until no word has a
pair left. Decoding joins the ids with the vocabulary and puts the pieces of a text
together by an ordered aggregation. Each distinct word is encoded once in a task.
"""

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from hydrorank.llm.words import text_slices
from hydrorank.sources.tables import table_path

#: How the vocabulary parts a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered per Python worker; the memory then starts afresh.
KNOWN = 1_000_000
#: Rows that one recursive query may gather. It keeps every round, so long words go on in another query.
GATHERED = 4_000_000

ENCODE = """
WITH RECURSIVE state AS (
    SELECT 0 AS round, word, pos, next, token, follower FROM start
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 32 | pos) AS rank, arg_min(next, merged::BIGINT << 32 | pos) AS gone
            FROM state JOIN merges ON a = token AND b = follower GROUP BY word
        ), pair AS (
            SELECT best.word, (rank >> 32)::INTEGER AS merged, rank & 4294967295 AS place, gone, next AS after, follower AS after_token
            FROM best JOIN state ON pos = gone
        )
        SELECT round + 1, word, pos,
               CASE WHEN pos = place THEN after ELSE next END,
               CASE WHEN pos = place THEN merged ELSE token END,
               CASE WHEN pos = place THEN after_token WHEN next = place THEN merged ELSE follower END
        FROM state JOIN pair USING (word)
        WHERE pos <> gone AND round < $rounds
    )
)
SELECT round, word, pos, next, token, follower FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
"""

DECODE = "SELECT text, string_agg(piece, '' ORDER BY pos) AS piece FROM tokens JOIN vocabulary USING (token) GROUP BY text"


class BytePairs:
    """Encodes and decodes by a vocabulary given as lines of a base64 token and its rank."""

    def __init__(self, ranks: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.words, self.known = regex.compile(PATTERN), {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "preserve_insertion_order": False})
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", dict(zip(("a", "b", "merged"), map(lambda x: pa.array(x, pa.int32()), zip(*merges)))))
        # Every byte as the character of its number, so that parts of characters are text too.
        self._table("vocabulary", {"token": pa.array(self.ranks.values(), pa.int32()), "piece": pa.array([t.decode("latin-1") for t in self.ranks])})

    def _table(self, name: str, columns: dict) -> None:
        source = pa.table(columns)
        self.db.register("source", source)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM source")
        self.db.unregister("source")

    def _learn(self, words: list[str]) -> None:
        raw = [w.encode() for w in words]
        rest = []
        for word, data in zip(words, raw):
            if (rank := self.ranks.get(data)) is not None:  # a word of the vocabulary is one token
                self.known[word] = rank.to_bytes(4, "little")
            else:
                rest.append((word, data))
        for at in range(0, len(rest), 50_000):
            part = rest[at : at + 50_000]
            size = np.array([len(data) for _, data in part])
            token = self.byte[np.frombuffer(b"".join(data for _, data in part), np.uint8)]
            pos = np.arange(size.sum())
            follower = np.append(token[1:], np.int32(-1))
            follower[np.cumsum(size) - 1] = -1  # nothing follows a word's last token
            state, done = {"word": np.repeat(np.arange(len(part)), size).astype(np.int32), "pos": pos, "next": pos + 1, "token": token, "follower": follower}, []
            while len(state["word"]):
                self._table("start", state)
                rounds = max(2, GATHERED // len(state["word"]))
                found = {name: np.asarray(column) for name, column in self.db.execute(ENCODE, {"rounds": rounds}).fetchnumpy().items()}
                open_ = found.pop("round") == rounds
                done.append([found[name][~open_] for name in ("word", "pos", "token")])
                state = {name: column[open_] for name, column in found.items()}
            word, place, token = map(np.concatenate, zip(*done))
            order = np.lexsort((place, word))
            ends = np.searchsorted(word[order], np.arange(len(part)), "right").tolist()
            ids, begin = token[order].astype("<u4").tobytes(), 0
            for (word, _), end in zip(part, ends):
                self.known[word], begin = ids[4 * begin : 4 * end], end

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        split = [self.words.findall(text or "") for text in texts]
        new = set().union(*split).difference(self.known)
        if new and len(self.known) + len(new) > KNOWN:
            self.known.clear()
            new = set().union(*split)
        self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that ids stand for."""
        size = np.array([len(ids) // 4 for ids in encoded], np.int64)
        out = [b""] * len(encoded)
        if size.sum():
            self._table("tokens", {"text": np.repeat(np.arange(len(size)), size), "pos": np.arange(size.sum()), "token": np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)})
            for text, piece in self.db.execute(DECODE).fetchall():
                out[text] = piece.encode("latin-1")
        return out


@lru_cache(maxsize=1)
def coder(ranks: str) -> BytePairs:
    """The worker's coder, kept from task to task."""
    return BytePairs(ranks)


def encode_texts(docs: DataFrame, ranks: str, text_column: str = "text", packed: bool = False) -> DataFrame:
    """All columns of ``docs`` but the text, plus ``token_ids`` and ``decoded`` (the bytes that the ids give back).

    A null or empty text has no ids and decodes to nothing. Repeated rows are kept. Columns
    named like the added ones are replaced. With ``packed``, ``token_ids`` is one binary value of
    little-endian unsigned 32-bit integers, as token files hold them, instead of an array.
    The time for one word grows with the square of its length.
    """
    docs = docs.drop("token_ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = [name for name in docs.columns if name != text_column]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_column, 4 << 20):
                ids = pairs.encode(part[text_column].to_pylist())
                if packed:
                    out = pa.array(ids, pa.binary())
                else:
                    flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
                    out = pa.ListArray.from_arrays(np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays([*(part[name] for name in kept), out, pa.array(pairs.decode(ids), pa.binary())], names=[*kept, "token_ids", "decoded"])

    schema = [docs.schema[name] for name in kept]
    return docs.mapInArrow(code, StructType([*schema, StructField("token_ids", BinaryType() if packed else ArrayType(IntegerType())), StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    coded = encode_texts(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), ranks, packed=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
