"""Training-data operators against plain versions of the same work, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from hydrorank.llm import bit_slices, byte_pairs, licences, neighbours, packing, pseudonyms, sharding, similarity, toxicity

BASE = [f"word{i}" for i in range(60)]
PASSAGE = " ".join(f"shared{i}" for i in range(20))
#: Null, empty, blank, short, very long, equal and nearly equal texts.
TEXTS = [None, "", " \n\t", "one", "One", "a b c d e", "été café, don't <|endoftext|>", " ".join(BASE), " ".join(BASE[:59]), " ".join(BASE[1:]),
         f"begin {PASSAGE} end", f"other start {PASSAGE}", f"{PASSAGE} {PASSAGE}", "long " * 5000, "x" * 300, " ".join(BASE)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, no_docs):
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert similarity.near_duplicates(no_docs).count() == 0


def test_near_duplicate_stage_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    text, near, other = " ".join(BASE), " ".join(BASE[:59]), PASSAGE
    rows = [(None, text), (None, other), (1, text), (1, text), (2, near), (3, other), (4, None), (5, "one"), (5, "two")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [*rows[:3], *rows[5:]]))


def test_packing_places_every_id_once_within_all_limits(docs, no_docs):
    from tokenizers import Tokenizer

    vocabulary = packing.read_tokenizer("word_bpe_49k.json")
    plain, limits = Tokenizer.from_str(vocabulary), packing.Limits(tokens=64, segments=3, loss_tokens=50)
    pieces, room = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, vocabulary, 1, limits).collect():
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        room[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(x for _, x in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
    for placed in room.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed[:-1])]).tolist()
        assert len(placed) <= 3 and sum(n for _, n in placed) <= 50
    assert packing.pack_documents(no_docs, vocabulary, 1).count() == 0


def test_shards_are_even_gapless_and_repeatable(docs, no_docs):
    rows = docs.withColumnRenamed("text", "body").selectExpr("doc_id", "body", "'x' AS shard")
    first, again = (sorted(map(tuple, sharding.shuffle_into_shards(r, 3, text_column="body").collect()), key=lambda r: r[0]) for r in (rows, rows.repartition(5)))
    assert first == again and [r[:2] for r in first] == list(enumerate(TEXTS))
    slots = [sorted(r[3] for r in first if r[2] == shard) for shard in range(3)]
    assert slots == [list(range(len(s))) for s in slots] and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.shuffle_into_shards(no_docs, 3).count() == 0


def test_shards_do_not_depend_on_the_cluster_and_are_written_in_order(spark, tmp_path):
    rows = spark.range(400).selectExpr("id AS doc_id", "repeat('x', int(id)) AS text")
    before, places = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("5", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            shards = sharding.shuffle_into_shards(rows, 4, bucket_bytes=9000)
            places.append({r["doc_id"]: (r["shard"], r["slot"]) for r in shards.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert places[0] == places[1] and len(places[0]) == 400
    sharding.write_shards(shards, str(tmp_path / "shards"))
    for shard in range(4):
        read = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()
        assert [r["slot"] for r in read] == list(range(100)) and all(places[0][r["doc_id"]] == (shard, r["slot"]) for r in read)


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(docs, no_docs):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.BytePairs(ranks).ranks, special_tokens={})
    for r in byte_pairs.encode_texts(docs, ranks).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert list(r["token_ids"]) == plain.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert byte_pairs.encode_texts(no_docs, ranks).count() == 0


@pytest.mark.parametrize("job, k", [(neighbours.nearest_by_cosine, 4), (bit_slices.top_by_inner_product, 4)])
def test_vector_searches_equal_a_full_search_with_ties(spark, job, k):
    rng = np.random.default_rng(1)
    x = rng.integers(-300, 300, (400, 16)).astype(float)
    x[50:90] = x[10]  # many equal vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None] if k and job is neighbours.nearest_by_cosine else x
    found = defaultdict(list)
    for r in job(rows, rows["vec_id"] % 10 == 0, k, 16, 128).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    for i in range(0, 400, 10):
        score = np.round(unit @ unit[i], 9)
        score[i] = -np.inf
        assert found[i] == np.lexsort((np.arange(400), -score))[:k].tolist()
    assert job(rows.limit(0), rows["vec_id"] % 10 == 0, k).count() == 0


def test_pseudonyms_keep_formats_and_links(spark, no_docs):
    # Invented values: none belongs to a person.
    text = "mail ann.lee@mail.example.com card 4111 1111 1111 1111 or 4111111111111111, call +1 (212) 555-0187 from 10.20.30.40 on 2020-02-29; 1234567890123456 stays"
    rows = spark.createDataFrame([(1, text), (2, "again 10.20.30.40."), (3, None), (4, "")], "doc_id long, text string")
    out = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(rows, "key").collect()}
    words = out[1][0].replace(",", "").replace(";", "").split()
    assert out[1][1] == 6 and out[3] == (None, 0) and out[4] == ("", 0)
    card = "".join(words[3:7])
    assert card == words[8] != "4111111111111111" and "1234567890123456 stays" in out[1][0]
    assert sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    assert out[2][0] == f"again {words[14]}." and words[14] != "10.20.30.40"
    assert pseudonyms.pseudonymise(no_docs, "key").count() == 0


def test_pseudonyms_know_formats_of_several_countries(spark):
    # Invented values: none belongs to a person. Each line holds spellings of one value.
    same = [["+1 212 555 0187", "(212) 555-0187", "212-555-0187"], ["+44 20 7946 0958", "+44 (0)20 7946 0958", "0044 20 7946 0958", "020 7946 0958"],
            ["+34 912 345 678", "912 345 678", "91 234 56 78"], ["+33 1 23 45 67 89", "01 23 45 67 89"], ["+49 30 1234567", "030/1234567"],
            ["1999-12-31", "12/31/1999", "31/12/1999", "31.12.1999"], ["2020-02-01", "2020/02/01", "1/2/2020", "01-02-2020"],
            ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"], ["DE89 3704 0044 0532 0130 00"]]
    stay = ["GB83 WEST 1234 5698 7654 32", "31/02/2020", "1 234 567", "3.14159265358"]
    rows = spark.createDataFrame([(v, f"At {v}, 12 OF") for v in sum(same, stay)], "value string, text string")
    out = {r["value"]: (r["text"][3:-7], r["n_replaced"]) for r in pseudonyms.pseudonymise(rows, "key").collect()}
    assert all(out[v] == (v, 0) for v in stay)
    for spellings in same:
        for v in spellings:
            assert out[v][1] == 1 and out[v][0] != v
    digits = lambda v: re.sub(r"\D", "", out[v][0])
    for spellings in same[:5]:
        assert len({digits(v)[-8:] for v in spellings}) == 1 and all(re.sub(r"\d", "9", out[v][0]) == re.sub(r"\d", "9", v) for v in spellings)
    for iso, *others in same[5:7]:
        y, m, d = map(int, out[iso][0].split("-"))
        assert {tuple(map(int, re.split(r"\D", out[v][0]))) for v in others} <= {(y, m, d), (d, m, y), (m, d, y)}
    assert (int(out["12/31/1999"][0][3:5]) > 12) and digits(same[7][0]) == digits(same[7][1])
    for v in same[7] + same[8]:
        account = out[v][0].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_pseudonyms_of_secrets_keep_their_case(spark):
    secret = "9f86d081884c7d659a2feaa0c55ad015"  # made up for this test
    rows = spark.createDataFrame([(1, f'token = "{secret}"'), (2, f'TOKEN = "{secret.upper()}"')], "doc_id long, text string")
    lower, upper = (r["text"] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect())
    assert secret not in lower and upper == lower.upper() and lower == lower.lower()


def test_toxicity_learns_ordered_grades(spark, no_docs):
    # Invented insults stand for toxic words.
    rng = np.random.default_rng(2)
    make = lambda n: " ".join([*rng.choice(BASE, 40), *["blorg", "snark"] * n])
    texts, counts = zip(*((make(n), n) for n in [0] * 300 + [1] * 40 + [3] * 40 + [6] * 40))
    model = toxicity.fit_severity(pa.array(texts), np.array(counts) > 0)
    rows = spark.createDataFrame([(n, make(n)) for n in (0, 1, 3, 6)] + [(9, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["severity"], r["grade"]) for r in toxicity.score_documents(rows, model).collect()}
    assert found[0][0] < found[1][0] < found[3][0] < found[6][0] and found[0][1] == found[9][1] == 0 < found[1][1]
    assert toxicity.score_documents(no_docs, model).count() == 0


def test_licences_are_found_by_family(spark, no_docs):
    model = licences.fit_licences([" ".join(BASE[i : i + 9]) for i in range(50)])
    text = "Some words of mine.\nReleased under the MIT License.\n\nLicensed under the Apache License, Version 2.0."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "my driving licence is released next week")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licences.scan_licences(rows, model).collect()) == [(1, 1, "MIT"), (1, 3, "Apache")]
    assert licences.scan_licences(no_docs, model).count() == 0


def test_sampled_paragraphs_are_whole_and_from_all_places(spark):
    lines = ["first", "second " * 500, "third"]
    rows = spark.createDataFrame([(i, "\n\n".join(lines)) for i in range(60)] + [(60, None), (61, ""), (62, "\n")], "doc_id long, text string")
    found = licences.sample_paragraphs(rows)
    assert len(found) == 60 and set(found) == set(lines) and found == licences.sample_paragraphs(rows.repartition(3))


def test_checksums_of_ids_are_those_of_their_bytes(spark, docs):
    pieces = packing.pack(docs.where("doc_id = 3"))
    assert pieces.selectExpr("crc32(ids) AS c", "ids").first()["c"] == zlib.crc32(bytes(pieces.first()["ids"]))


def test_long_words_go_on_in_further_queries(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    texts = ["the" * 40 + " unbelievably", "x" * 90, None, ""]
    whole = byte_pairs.BytePairs(ranks).encode(texts)
    monkeypatch.setattr(byte_pairs, "GATHERED", 600)
    assert byte_pairs.BytePairs(ranks).encode(texts) == whole
