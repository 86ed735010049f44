"""Mixing sources to target weights by fitting whole documents into word budgets.

A source's budget is first spent on whole passes over all its documents. What remains is
a subset-sum problem over document lengths: the number of documents of each exact
length bounds how often the length can be used. Documents of a length are
interchangeable, so only a count is fixed for each length, and a seeded order picks
the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed
from tallyframe.llm.words import split_words

#: A document is taken at most this often.
MOST_COPIES = 3
#: Slices of the seeded order of one length; only the slice at the border is sorted.
SLICES = 256
#: Words of the budget that the exact knapsack fills; the rest is spent in proportion.
KNAPSACK = 1 << 16

def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than blank, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long")


def share_targets(sizes: list[int], weights: list[float], most: float = MOST_COPIES) -> list[float]:
    """Targets that share the total of ``sizes`` by weight, none above ``most`` times its own size.

    What a source cannot take is shared among the others by weight until all fit.
    """
    targets, capped = [0.0] * len(sizes), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        total = sum(weights[i] for i in free)
        for i in free:
            targets[i] = left * weights[i] / total
        over = {i for i in free if targets[i] > most * sizes[i]}
        if not over:
            return targets
        for i in over:
            targets[i] = float(most * sizes[i])
        capped |= over


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to the budget, or as near as they can.

    All but the last ``KNAPSACK`` words go to the lengths in proportion to their numbers, then
    greedily from the longest; a bounded knapsack fills the rest exactly if any choice does.
    """
    total = int((lengths * counts).sum())
    budget = min(budget, total)
    if not total:
        return np.zeros(len(lengths), np.int64)
    # Python's whole numbers do not overflow where many long documents meet a large budget.
    taken = np.array([int(n) * max(0, budget - KNAPSACK) // total for n in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        more = min(int(counts[i] - taken[i]), max(0, left - KNAPSACK // 2) // int(lengths[i])) if lengths[i] else 0
        taken[i] += more
        left -= more * int(lengths[i])
    # Bit s of ``reached`` says that the items so far can add up to s; counts split into powers of two.
    top = min(left + int(lengths.max()), total - budget + left)
    reached, mask, items = [1], (1 << (top + 1)) - 1, []
    for i in np.argsort(lengths, kind="stable"):
        free, piece = int(min(counts[i] - taken[i], top // lengths[i])) if lengths[i] else 0, 1
        while free > 0 and not reached[-1] >> left & 1:
            piece = min(piece, free)
            items.append((i, piece))
            reached.append((reached[-1] | reached[-1] << piece * int(lengths[i])) & mask)
            free, piece = free - piece, 2 * piece
    sums = reached[-1]
    below = (sums & (1 << (left + 1)) - 1).bit_length() - 1
    above = sums >> left
    above = left + (above & -above).bit_length() - 1 if above else None
    at = above if above is not None and above - left < left - below else below
    for (i, piece), before in zip(reversed(items), reversed(reached[:-1]), strict=True):
        if not before >> at & 1:
            taken[i] += piece
            at -= piece * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), source: str = "source", text: str = "text", id: str = "doc_id", seed: int = 0
) -> DataFrame:
    """``docs`` with the number of times that a mixture of its sources takes each document.

    The mixture has as many words as all documents. Sources in order of their names, NULL
    last, have the ``weights`` in turn and share the words by them; a source gives at most
    three times what it holds. Adds ``size`` (words of the document), ``source_size`` and
    ``target`` (words that its source holds and should give) and ``copies`` (0 to 3).
    Documents without words have size 0 and are taken once, so that an empty text is neither lost
    nor repeated. The choice depends on the seed, the id and the text alone, so reruns agree; repeated
    rows may be taken different numbers of times. Columns with the new names are replaced.
    """
    new = ("size", "source_size", "target", "copies")
    kept = [c for c in docs.columns if c not in new]
    order = F.xxhash64(F.lit(seed), docs[id], F.xxhash64(docs[text]))
    name = F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit("-"))
    sized = docs.select(*[docs[c] for c in kept], word_count(docs[text]).alias("size"), name.alias("__source"), order.alias("__order"))
    sized = sized.withColumn("__slice", F.pmod("__order", F.lit(SLICES)))
    counts = checkpointed(sized.groupBy("__source", "size", "__slice").agg(F.count("*").alias("n")))
    totals = counts.groupBy("__source").agg(F.sum(F.col("size") * F.col("n"))).collect()
    totals.sort(key=lambda r: (r[0] == "-", r[0]))
    held = [r[1] for r in totals]
    targets = share_targets(held, [weights[i % len(weights)] for i in range(len(held))]) if sum(held) else [0.0] * len(held)
    plan = docs.sparkSession.createDataFrame(
        [(r[0], r[1], t) for r, t in zip(totals, targets, strict=True)], "__source string, source_size long, target double"
    )
    by_length = counts.groupBy("__source", "size").agg(F.sum("n").alias("n")).join(plan, "__source")

    def fit(groups: pd.DataFrame) -> pd.DataFrame:
        held, goal = int(groups["source_size"].iloc[0]), round(groups["target"].iloc[0])
        whole = min(goal // held, MOST_COPIES) if held else 0
        extra = fit_budget(groups["size"].to_numpy(np.int64), groups["n"].to_numpy(np.int64), goal - whole * held)
        return groups.assign(whole=np.where(groups["size"] > 0, whole, 1), extra=extra)

    columns = "__source string, size long, n long, source_size long, target double, whole long, extra long"
    fitted = by_length.groupBy("__source").applyInPandas(fit, columns).drop("n")
    # Of the documents of one length, the slices before the border give all, the border slice its first few.
    running = Window.partitionBy("__source", "size").orderBy("__slice")
    slices = counts.withColumn("before", F.sum("n").over(running) - F.col("n")).join(fitted, ["__source", "size"])
    slices = slices.withColumn("first", F.greatest(F.lit(0), F.col("extra") - F.col("before"))).drop("extra", "before", "n")
    place = F.row_number().over(Window.partitionBy("__source", "size", "__slice").orderBy("__order"))
    chosen = sized.join(slices, ["__source", "size", "__slice"]).withColumn("__place", place)
    copies = F.col("whole") + (F.col("__place") <= F.col("first")).cast("long")
    return chosen.select(*kept, "size", "source_size", "target", copies.alias("copies"))
