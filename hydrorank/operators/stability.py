"""How sure a section's place among the best is when only the order of the weights is trusted."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import SCORE_WEIGHTS, TOP_N
from hydrorank.operators.stats import value_ranks
from hydrorank.sources.scratch import materialize

#: Random weightings. The standard error of a share is then at most 0.5 / sqrt(DRAWS), or 0.0035.
DRAWS = 20_000
#: Weightings tried first. Their best sections are few and set the bar for all the others.
PROBES = 64
SEED = 42
#: Scores computed at a time in a task.
BLOCK = 1 << 21
#: Most weightings in a group of similar ones, which are ruled out together for a section.
GROUP = 160


def ordered_weights(n_drivers: int, draws: int, seed: int = SEED) -> np.ndarray:
    """``draws`` rows of non-negative weights, each from the largest down and with sum 1, uniformly distributed over all such."""
    shares = np.random.default_rng(seed).exponential(size=(draws, n_drivers))
    return -np.sort(-shares / shares.sum(axis=1, keepdims=True), axis=1)


def scores(drivers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each section under each weighting, added in a fixed order so that equal sections score equal everywhere."""
    total = np.zeros((len(drivers), len(weights)))
    for k in range(drivers.shape[1]):
        total += drivers[:, k, None] * weights[None, :, k]
    return total


def similar_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Numbers of the weightings in groups of at most GROUP similar ones, by halving along the widest driver."""
    groups, done = [np.arange(len(weights))], []
    while groups:
        group = groups.pop()
        if len(group) <= GROUP:
            done.append(group)
            continue
        own = weights[group]
        order = group[np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def may_reach(drivers: np.ndarray, weights: np.ndarray, levels: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Sections that may score ``levels`` under one of some similar weightings; all that do are among them.

    Sections are compared with one, ``like``, that scores about as much: what another scores more
    under any of the weightings is at most what it does in their middle, plus their spread.
    """
    low, high = weights.min(axis=0), weights.max(axis=0)
    more = drivers - like
    most = more @ ((low + high) / 2) + np.abs(more) @ ((high - low) / 2)
    return most >= (levels - weights @ like).min() - 1e-9 * (1 + np.abs(levels).max())


def best_under(sections: DataFrame, drivers: Sequence[str], weights: np.ndarray, n: int, bar: tuple[np.ndarray, np.ndarray, list[tuple[slice, np.ndarray]]] | None = None) -> DataFrame:
    """The ``n`` best sections under each weighting: (draw, section_id), ties to the smaller id.

    ``bar`` holds, for each weighting, score and id of a section that at least n - 1 others
    precede or equal; whatever comes after it is left out before the shuffle. Its third part
    lists runs of similar weightings, each with the drivers of a section near the bar there.
    """

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("section_id")
            ids = np.array(batch["section_id"].to_pylist(), object)
            values = np.column_stack([batch[d].to_numpy(zero_copy_only=False) for d in drivers])
            step = max(1, BLOCK // max(1, len(ids)))
            runs = [(slice(at, at + step), None) for at in range(0, len(weights), step)] if bar is None else bar[2]
            for part, like in runs:
                if bar is None:
                    found, own = scores(values, weights[part]), ids
                    draw, row = np.nonzero(np.ones(found.T.shape, bool))
                else:
                    able = np.flatnonzero(may_reach(values, weights[part], bar[0][part], like))
                    if not len(able):
                        continue
                    found, own = scores(values[able], weights[part]), ids[able]
                    draw, row = np.nonzero((found >= bar[0][part]).T)
                    level = found[row, draw]
                    fits = level > bar[0][part][draw]
                    fits[~fits] = own[row[~fits]] <= bar[1][part][draw[~fits]]
                    draw, row = draw[fits], row[fits]
                # Rows are in the order of their ids, so a stable sort settles ties.
                order = np.lexsort((row, -found[row, draw], draw))
                draw, row = draw[order], row[order]
                place = np.arange(len(draw)) - np.searchsorted(draw, draw)
                draw, row = draw[place < n], row[place < n]
                yield pa.RecordBatch.from_pydict({"draw": pa.array(draw + part.start, pa.int32()), "section_id": pa.array(own[row], pa.string()), "level": pa.array(found[row, draw], pa.float64())})

    found = sections.select("section_id", *drivers).mapInArrow(candidates, "draw int, section_id string, level double")
    order = Window.partitionBy("draw").orderBy(F.col("level").desc(), "section_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select("draw", "section_id")


def written_rank(scored: DataFrame) -> DataFrame:
    """``section_id`` and its place ``rank`` by score descending, ties by id, without sorting all rows in one task."""
    ranks = value_ranks(scored, "score").select(F.col("value").alias("score"), (F.col("n") - F.col("n_below") - F.col("n_equal")).alias("ahead"))
    among_equals: Column = F.row_number().over(Window.partitionBy("score").orderBy("section_id"))
    return scored.select("section_id", "score").join(ranks, "score").select("section_id", (F.col("ahead") + among_equals).cast("int").alias("rank"))


def shortlist_stability(ranking: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS, n: int = TOP_N, draws: int = DRAWS) -> DataFrame:
    """Probability (``share``) of each scored section to be among the ``n`` best under random weights that keep the given order.

    All sections are judged under every one of ``draws`` weightings. The best under the first
    few weightings, at most n * PROBES sections, are fetched; the n-th best of them is a bar that
    a section must reach under the other weightings. Most sections are far below it for whole
    groups of similar weightings, and only the others are scored one by one. So hardly more than n rows per weighting are
    shuffled, however many sections there are. The shares add up to n.
    """
    drivers = [name for name, _ in sorted(weights, key=lambda w: -w[1])]
    scored = materialize(ranking.where(F.col("score").isNotNull()).select("section_id", "score", *drivers), "scored")
    drawn = ordered_weights(len(drivers), draws)
    strong = scored.join(best_under(scored, drivers, drawn[:PROBES], n).select("section_id").distinct(), "section_id", "left_semi").orderBy("section_id").collect()
    bar = None
    if len(strong) >= n:
        ids, values = np.array([r["section_id"] for r in strong], object), np.array([[r[d] for d in drivers] for r in strong])
        groups = similar_weights(drawn)
        drawn = drawn[np.concatenate(groups)]
        levels, last, nths = np.empty(draws), np.empty(draws, object), np.empty(draws, int)
        for start in range(0, draws, 1000):
            found = scores(values, drawn[start : start + 1000])
            nth = np.argsort(-found, axis=0, kind="stable")[n - 1]
            levels[start : start + 1000], last[start : start + 1000], nths[start : start + 1000] = found[nth, np.arange(len(nth))], ids[nth], nth
        ends = np.cumsum([len(g) for g in groups]).tolist()
        bar = levels, last, [(slice(a, b), values[nths[(a + b) // 2]]) for a, b in zip([0, *ends], ends)]
    chosen = best_under(scored, drivers, drawn, n, bar).groupBy("section_id").agg((F.count(F.lit(1)) / draws).alias("share"))
    return written_rank(scored).join(chosen, "section_id", "left").select("section_id", "rank", F.coalesce("share", F.lit(0.0)).alias("share"))
