"""Spelling variants: words one edit apart, found by walking a trie as a table.

The words are the paths of a trie whose unary stretches are merged. It is built and walked
level by level with joins: at each branching point, every word that passes through it takes
one edit, which gives a state (word, position, node). A state then has to find the rest of
its word below its node. States that end at a word are neighbours.

Two words with one edit between them share their first or their last half. So the trie
holds each word forwards and backwards, and edits are only made in the second half of a
path, where few words are left at a node. The number of levels is that of the branching
points on a path, not the length of the longest word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.sources.scratch import materialize

#: First signs of the paths that hold words forwards and backwards; no word contains them.
FORWARD, BACKWARD = ">", "<"
#: Letters of words, once A-Z are lower-cased.
LETTER = r"[a-zÀ-ÿ]"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): lower-cased runs of Latin letters in all texts, by number of occurrences.

    Only A-Z are lower-cased. Null and empty texts have no words. Runs of fewer than ``min_length``
    letters and words with fewer than ``min_count`` occurrences are left out.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    # The outer form spares a filter that would find all words once more.
    return docs.select(F.explode_outer(runs).alias("word")).where("word is not null").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def shared_length(a: Column, b: Column) -> Column:
    """Number of leading signs that two strings have in common."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return F.when(a == b, F.length(a)).otherwise(F.array_position(same, F.lit(False)).cast("int") - 1)


def one_edit_pairs(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs (word, near) of distinct words that one inserted, deleted or replaced sign parts, in both orders.

    No word may have fewer than ``min_length`` signs (2 at least).
    """
    sub = lambda text, start, size: F.substr(text, start, size)
    path, stem, node, lo, pos = (F.col(c) for c in ("path", "stem", "node", "lo", "pos"))
    size = F.length(path)
    both = F.array(F.concat(F.lit(FORWARD), "word"), F.concat(F.lit(BACKWARD), F.reverse("word")))
    passing = words.select(F.explode(both).alias("path")).withColumn("node", F.substring("path", 1, 1 + min_length // 2))
    states, found = None, []
    while True:
        # All words below a node share its stem, up to the next branching point or the only word.
        ends = passing.groupBy("node").agg(F.min("path").alias("lo"), F.max("path").alias("hi"))
        nodes = materialize(ends.select("node", "lo", shared_length(lo, F.col("hi")).alias("stem"), (lo == F.col("hi")).alias("single")), "trie-nodes")
        if states is not None:
            label = stem - F.length(node)
            at = pos + label
            met = (states.join(nodes, "node").where(sub(path, pos, label) == sub(lo, F.length(node) + 1, label)).withColumn("at", at)
                   .where((F.col("at") <= size) & ~F.col("single") | (F.col("at") > size) & (F.length(lo) == stem)))
            met = materialize(met.select(
                "path", F.when(F.col("at") > size, lo).alias("near"), (F.col("at") + 1).alias("pos"),
                F.concat(sub(lo, F.lit(1), stem), sub(path, F.col("at"), F.lit(1))).alias("node")), "trie-states")
            found.append(met.where("near is not null").select("path", "near"))
        branching = materialize(passing.join(nodes.where("not single"), "node").select("path", "node", "stem", (F.length(lo) == stem).alias("is_word")), "trie-paths")
        if branching.isEmpty():
            break
        letter, following = sub(path, stem + 1, F.lit(1)), sub(path, stem + 2, F.lit(1))
        going_on = branching.where(size > stem)
        edges = going_on.groupBy("node").agg(F.collect_set(letter).alias("letters"))
        # Replace the next letter by a larger one, or leave it out; the other direction is the same pair.
        replaced = F.transform(F.filter("letters", lambda x: x > letter), lambda x: F.struct(x.alias("letter"), (stem + 2).alias("pos")))
        left_out = F.transform(F.filter("letters", lambda x: (x == following) & (x != letter)), lambda x: F.struct(x.alias("letter"), (stem + 3).alias("pos")))
        # The first sign of a path is no letter, hence the half of the word plus one.
        editable = going_on.where(stem >= F.floor((size - 1) / 2) + 1)
        edited = (editable.join(edges, "node").select("path", "stem", F.explode(F.concat(replaced, left_out)).alias("edit"))
                  .select("path", F.col("edit.pos").alias("pos"), F.concat(sub(path, F.lit(1), stem), F.col("edit.letter")).alias("node")))
        found.append(editable.where((size == stem + 1) & F.col("is_word")).select("path", sub(path, F.lit(1), stem).alias("near")))
        states = edited if states is None else edited.unionByName(met.where("near is null").select("path", "pos", "node"))
        passing = going_on.select("path", sub(path, F.lit(1), stem + 1).alias("node"))
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    word = lambda c: F.when(F.col(c).startswith(FORWARD), F.substr(c, F.lit(2))).otherwise(F.reverse(F.substr(c, F.lit(2))))
    pairs = pairs.select(word("path").alias("a"), word("near").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends. Forms must not run in a circle."""
    links = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each round doubles the steps that a link spans.
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def variant_groups(words: DataFrame, min_length: int = 7, ratio: int = 10) -> DataFrame:
    """The usual spelling of each word: (word, n, n_near, form, form_n, root).

    ``words`` has distinct words of at least ``min_length`` signs and their counts ``n``. ``form`` is the most frequent
    word one edit away (ties: the first in code-point order) if it occurs at least ``ratio``
    times (more than 1) as often, else null; ``root`` is where following the forms ends, the word itself if
    it has none. An empty table gives no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    near = one_edit_pairs(words, min_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= ratio * F.col("n")
    known = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")), "variants")
    return known.join(last_forms(known.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
