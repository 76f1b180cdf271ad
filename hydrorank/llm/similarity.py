"""Near-duplicate texts by an exact size-aware join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of 5-word shingles is at
least a threshold. Candidates come from two kinds of keys. Small sets enumerate all pairs
(fixed-size subsets) of their rarest shingles: many keys, but hardly any chance hits. Large
sets enter their rarest shingles in inverted lists, which are then scanned. A cost estimate
over all sets puts the boundary between small and large. Sets near the boundary do both, so
every pair above the threshold shares a key.

Groups of copies stay cheap. Equal sets count as one. In each list all sets are compared
with a hub first; only sets that are then still in different components are compared
with each other. So components are exact without a comparison of all pairs in a group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.llm.components import connected_components
from hydrorank.llm.words import mix, text_slices, text_word_hashes, window_hashes
from hydrorank.sources.scratch import materialize
from hydrorank.sources.tables import table_path

SHINGLE = 5
#: Least similarity, in hundredths.
SIMILAR = 75
#: Counters of shingle frequency (4 bytes each). They only order shingles, so collisions cost time, never links.
COUNTERS = 1 << 22
BLOCK = 1 << 16
#: Largest set that may count as small.
MOST_SMALL = 12
#: Similar sets of more than ENOUGH_FROM shingles share at least ENOUGH keys; a hub is tried from half of them on.
ENOUGH, ENOUGH_FROM = 6, 16
#: Hubs that the sets of a group are compared with in a round, and the rounds.
HUBS, HUB_ROUNDS = 6, 1
#: Bits of the map that tells very different sets apart before their texts are fetched.
MAP_BITS = 1024
#: Bits of the parities that do so before two sets are even paired.
PARITY_BITS = 128
#: Keys that one task compares, and sets whose keys are sent together.
BUCKET_KEYS, SENT_SETS = 1 << 18, 1000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending; a text of fewer words has one shingle, an empty one none."""
    words, before = text_word_hashes(texts, lower=True)
    windows = window_hashes(words, SHINGLE)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= SHINGLE:
            yield np.unique(windows[a : b - SHINGLE + 1])
        elif b > a:
            yield mix(window_hashes(words[a:b], b - a) + np.uint64(b - a))
        else:
            yield windows[:0]


def least_overlap(size: int) -> int:
    """Fewest shingles that a set of this size shares with any similar set."""
    return -(-SIMILAR * size // 100)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur over all texts, by hash modulo COUNTERS."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for hashes in shingle_sets(part["text"]):
                    total[(hashes % np.uint64(COUNTERS)).astype(np.int64)] += 1
        yield blocks(dict(enumerate(total.reshape(-1, BLOCK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                part = np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
                total[block] = total[block] + part if block in total else part
        yield blocks(total)

    def blocks(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": pa.array(found.keys(), pa.int32()), "counts": pa.array([zlib.compress(x.tobytes(), 1) for x in found.values()], pa.binary())})

    schema = "block int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    total = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint32)
    for block, counts in zip(parts["block"].to_pylist(), parts["counts"].to_pylist()):
        total[block] = np.frombuffer(zlib.decompress(counts), np.uint32)
    return total.reshape(-1)


def signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document: size and fingerprint (``h1``, ``h2``) of its set, its rarest shingles in a fixed order, the length of their lists, and a bit map and parities of all its shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        chance = np.uint32(np.median(often))
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for hashes in shingle_sets(part["text"]):
                    n = len(hashes)
                    count = often[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                    first = np.argsort(count, kind="stable")[: n - least_overlap(n) + (2 if n <= ENOUGH_FROM else ENOUGH)]
                    load = int(np.maximum(count[first], chance).sum()) - int(chance) * len(first)
                    bits = np.zeros(MAP_BITS, bool)
                    bits[(hashes >> np.uint64(32)).astype(np.int64) % MAP_BITS] = True
                    odd = np.bincount((hashes & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
                    rows.append((n, int(hashes.sum(dtype=np.uint64).view(np.int64)), int(mix(hashes).sum(dtype=np.uint64).view(np.int64)), load, *np.packbits(odd.astype(bool)).view(np.int64).tolist(), np.packbits(bits).view(np.int64), hashes[first].view(np.int64)))
                n, h1, h2, load, odd1, odd2, bits, rare = zip(*rows)
                bits = pa.FixedSizeListArray.from_arrays(np.concatenate(bits), MAP_BITS // 64).cast(pa.list_(pa.int64()))
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32), np.concatenate(rare))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x, pa.int64()) for x in (n, h1, h2, load, odd1, odd2)), bits, rare],
                                                 names=["doc_id", "n", "h1", "h2", "load", "odd1", "odd2", "bits", "rare"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, h1 long, h2 long, load long, odd1 long, odd2 long, bits array<long>, rare array<long>")


def small_boundary(sets: DataFrame) -> int:
    """Largest size at which enumerating subsets costs less than inverted lists, over all sets."""
    by_size = {r["n"]: r for r in sets.where(F.col("n") <= 2 * MOST_SMALL).groupBy("n").agg(F.count("*").alias("sets"), F.sum("load").alias("load")).collect()}

    def cost(boundary: int) -> int:
        total = 0
        for n, r in by_size.items():
            rare = n - least_overlap(n) + 1
            if n <= boundary:
                total += r["sets"] * rare * (rare + 1) // 2
            if 100 * n > SIMILAR * boundary:
                total += r["sets"] * rare + r["load"]
        return total

    return min(range(MOST_SMALL + 1), key=cost)


def own_keys(n: int, rare: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set of size ``n`` looks for others, and their places.

    A place is how many of the set's shingles are rarer than the key; -1 for pairs of shingles.
    """
    keys, places = [rare[:0]], [np.zeros(0, np.int64)]
    if n <= boundary:
        a, b = np.triu_indices(len(rare), 1)
        keys.append(mix(mix(rare[a]) + rare[b]))
        places.append(np.full(len(a), -1))
    if 100 * n > SIMILAR * boundary:
        keys.append(rare[:-1] if n <= ENOUGH_FROM else rare)
        places.append(np.arange(len(keys[-1])))
    return np.concatenate(keys), np.concatenate(places)


def packed(columns: np.ndarray) -> bytes:
    """Rows of 64-bit integers with their bytes ordered by significance, so that the many zeros compress away."""
    return np.ascontiguousarray(columns.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)).tobytes()


def unpacked(data: pa.Scalar, n_columns: int) -> np.ndarray:
    """What ``packed`` was given."""
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(n_columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def shared_keys(sets: DataFrame, boundary: int, n_keys: int) -> DataFrame:
    """The keys that several sets have: (key, doc_id, n, place). ``n_keys`` is about how many keys all have.

    Most keys belong to one set only, so all are sent just once, packed, to the task that
    finds the shared ones. Sets that are sent together and have a key in common know that it
    is shared; only one of them goes there, so a key of very many sets does not pile up.
    """
    sets = sets.where("n > 2").select("doc_id", "n", "rare")  # Sets of one or two shingles are only similar to equal ones.
    n_buckets = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_keys // BUCKET_KEYS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, SENT_SETS) for at in range(0, batch.num_rows, SENT_SETS)):
                sizes = part["n"].to_numpy()
                own = [own_keys(n, rare.values.to_numpy().view(np.uint64), boundary) for n, rare in zip(sizes.tolist(), part["rare"])]
                at = np.repeat(np.arange(len(own)), [len(keys) for keys, _ in own])
                key, place = (np.concatenate(x) for x in zip(*own))
                order = np.argsort(key, kind="stable")
                key, place, at = key[order], place[order], at[order]
                first = np.ones(len(key), bool)
                first[1:] = key[1:] != key[:-1]
                alone = first & np.append(first[1:], True)
                doc = part["doc_id"].to_numpy()[at]
                bucket = np.where(first, key, mix(doc)) % np.uint64(n_buckets)
                # 1: known from this set only; 2: shared.
                rows = np.stack([key.view(np.int64), doc, sizes[at], place, np.where(alone, 1, 2)])
                order = np.argsort(bucket, kind="stable")
                rows, bucket = rows[:, order], bucket[order]
                edge = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
                found = [packed(np.ascontiguousarray(rows[:, a:b])) for a, b in zip(edge.tolist(), [*edge[1:].tolist(), len(bucket)])]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[edge].astype(np.int32)), pa.array(found, pa.binary())], names=["bucket", "found"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpacked(x, 5) for batch in batches for x in batch["found"]]
        if not found:
            return
        rows = np.concatenate(found, 1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        start = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1]))
        shared = np.repeat(np.add.reduceat(rows[4], start) > 1, np.diff(np.append(start, rows.shape[1])))
        whole = pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:4, shared]], names=["key", "doc_id", "n", "place"])
        yield from (whole.slice(at, 20_000) for at in range(0, whole.num_rows, 20_000))

    return sets.mapInArrow(send, "bucket int, found binary").repartition(n_buckets, "bucket").mapInArrow(meet, "key long, doc_id long, n long, place long")


def full_sets(docs: DataFrame) -> DataFrame:
    """Every document's whole shingle set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                own = [x.view(np.int64) for x in shingle_sets(part["text"])]
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in own])]).astype(np.int32), np.concatenate(own))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def with_ids(docs: DataFrame, ids: DataFrame, n_bits: int) -> DataFrame:
    """Documents whose ``doc_id`` is among ``ids``, and a few others, without a shuffle of their texts.

    Hashes of the ids are kept as a bit map, which goes to every task; with a bit or more per
    document it stays small beside the texts.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(n_bits)) + 1
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = ids.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    asked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    return docs.withColumn("_block", block).join(F.broadcast(maps), "_block").where(asked).select(*docs.columns)


def sets_of(docs: DataFrame, pairs: DataFrame, n_docs: int) -> DataFrame:
    """The whole sets of all documents in some pairs, and of a few others."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    return materialize(full_sets(with_ids(docs, asked, 8 * n_docs + 1)), "sets")


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= SIMILAR * (F.size("x") + F.size("y") - both)).select("a", "b")


def overlap_needed() -> Column:
    """Fewest shingles that two similar sets of sizes ``n`` and ``m`` have in common."""
    return F.ceil(SIMILAR * (F.col("n") + F.col("m")) / (100 + SIMILAR))


def hub_pairs(near: DataFrame) -> DataFrame:
    """The pairs (a, b) of sizes n and m that meet under some keys; between large sets a single one is often chance."""
    sizes = 100 * F.least("n", "m") >= SIMILAR * F.greatest("n", "m")
    met = near.where(sizes).groupBy("a", "b", "n", "m").agg(F.count("*").alias("keys"))
    return met.where((F.least("n", "m") <= ENOUGH_FROM) | (F.col("keys") >= ENOUGH // 2)).select("a", "b")


def pairs_left(apart: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components that may be similar: every similar pair is among them.

    All shingles have one order, the rarest first. What two similar sets share cannot begin
    late in either of them, or too little would be left to share. So a key only brings
    together sets that have it early enough for their two sizes; in a large group whose
    members share much but not enough, hardly any do. Each parity in which two sets differ
    stands for at least one shingle that only one of them has, which rules out most of the rest.
    """
    a = apart.select("key", F.col("doc_id").alias("a"), "n", "place", "component", "odd1", "odd2")
    b = apart.select("key", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("place").alias("there"), F.col("component").alias("other"), F.col("odd1").alias("other1"), F.col("odd2").alias("other2"))
    sizes = 100 * F.least("n", "m") >= SIMILAR * F.greatest("n", "m")
    early = (F.col("place") <= F.col("n") - overlap_needed()) & (F.col("there") <= F.col("m") - overlap_needed())
    differ = F.bit_count(F.col("odd1").bitwiseXOR(F.col("other1"))) + F.bit_count(F.col("odd2").bitwiseXOR(F.col("other2")))
    close = differ <= F.col("n") + F.col("m") - 2 * overlap_needed()
    return a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("component") != F.col("other")) & sizes & early & close).select("a", "b", "n", "m").distinct()


def maps_agree(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sizes n and m whose bit maps do not rule out that they are similar.

    Each bit in which the maps differ stands for at least one shingle that only one set has.
    """
    # An id that occurs with several texts has several maps.
    maps = lambda name, size, bits: signed.select(F.col("doc_id").alias(name), F.col("n").alias(size), F.col("bits").alias(bits))
    both = pairs.join(maps("a", "n", "x"), ["a", "n"]).join(maps("b", "m", "y"), ["b", "m"])
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return both.where(differ <= F.col("n") + F.col("m") - 2 * overlap_needed()).select("a", "b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest document reachable by links) of every document.

    Null and empty texts have no shingles and stay alone. A repeated ``doc_id`` gives one
    row per repetition, linked by each of its texts. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(signatures(docs, shingle_counts(docs)), "signatures")
    # Equal sets are one: the smallest document stands for all.
    first = signed.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"))
    alone = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    n_docs, n_keys = signed.agg(F.count("*"), F.coalesce(F.sum(F.size("rare")), F.lit(0))).first()
    lists = materialize(shared_keys(alone, small_boundary(signed), n_keys), "lists")
    apart = lists.withColumn("component", F.col("doc_id"))
    links = tried = None
    for turn in range(HUB_ROUNDS):
        # Every set with some hubs of its lists: near copies of one text that differ too much
        # from one hub resemble another, and the hubs each other.
        order = F.xxhash64(F.lit(turn), F.pmod("key", F.lit(HUBS)), "doc_id")
        hubs = apart.groupBy("key").agg(F.min(F.struct(order.alias("order"), "doc_id", "n", "component")).alias("hub"))
        near = (apart.join(hubs, "key").where("component <> hub.component")
                .select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"),
                        F.when(F.col("doc_id") < F.col("hub.doc_id"), F.col("n")).otherwise(F.col("hub.n")).alias("n"),
                        F.when(F.col("doc_id") < F.col("hub.doc_id"), F.col("hub.n")).otherwise(F.col("n")).alias("m")))
        pairs = materialize(hub_pairs(near), "pairs")
        found = materialize(similar(pairs, sets_of(docs, pairs, n_docs)), "links")
        links, tried = (found, pairs) if links is None else (links.unionByName(found), tried.unionByName(pairs))
        joined = connected_components(links).withColumnRenamed("node", "doc_id")
        # An id that occurs with several texts has several parities.
        placed = alone.select("doc_id", "n", "odd1", "odd2").join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        apart = lists.join(placed, ["doc_id", "n"])
        mixed = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
        apart = materialize(apart.join(mixed, "key"), "apart")
    # What the hubs have not joined is compared directly.
    rest = materialize(maps_agree(pairs_left(apart).join(tried, ["a", "b"], "left_anti"), alone), "pairs")
    more = similar(rest, sets_of(docs, rest, n_docs))
    final = connected_components(links.unionByName(more)).withColumnRenamed("node", "first")
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), "n", "h1", "h2").join(first, ["n", "h1", "h2"], "left").join(final, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
