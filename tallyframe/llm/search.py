"""Ranked lexical search with the best position algorithm.

For each block of documents, every query term has a list of the documents that hold it, by
falling impact. A search reads the lists of its terms in step from the top and looks up
each new document's whole score directly. The best position of a list is the end of its
unbroken run of seen documents, however they were found: a document not seen yet can gain no more from
the list than the impact there. The search of a block ends once the sum of these
impacts is below the k-th best score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tallyframe.llm.batches import ragged
from tallyframe.llm.checkpoints import stored

#: Text of queries, in bytes, that one pass over the documents answers.
QUERY_BYTES = 4_000_000
#: Documents read from each list at first; the depth doubles while a search goes on.
DEPTH = 8

#: Lower case for A-Z, and a blank for every other ASCII character that is neither letter nor digit.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and all characters outside ASCII, with A-Z in lower case; none for NULL."""
    return (text or "").encode().translate(_FOLD).split()


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries as (id, terms), in blocks of about ``QUERY_BYTES`` of text."""
    block, size = [], 0
    for id, text in queries.toLocalIterator():
        block.append((id, terms_of(text)))
        size += len(text)
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """By document: its id, the number of all its terms, and numbers and counts of those in ``numbers``."""
    names = ["doc", "n", "terms", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bounds, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                held = Counter(filter(None.__ne__, map(numbers.get, words)))
                sizes.append(len(words))
                terms.extend(held.keys())
                counts.extend(held.values())
                bounds.append(len(terms))
            offsets = pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=names)

    return docs.mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The documents of a block by term, in order of impact, and the impacts by document."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.bounds, self.terms, self.impacts = ids, bounds, terms, impacts
        row = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.lexsort((-impacts, terms))
        self.listed, self.falling = row[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (negative score, id), given those of earlier blocks, for terms that count ``times`` each."""
        starts, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        held = sizes > 0
        terms, times, starts, sizes = terms[held], times[held], starts[held], sizes[held]
        weight = np.zeros(len(self.starts), np.int64)
        weight[terms] = times
        seen = np.zeros(len(self.ids), bool)
        read, depth = np.zeros(len(terms), np.int64), DEPTH
        while len(terms):
            upto = np.minimum(sizes, depth)
            met = self.listed[ragged(starts + read, upto - read)]
            new = np.unique(met[~seen[met]])
            seen[new] = True
            if len(new):
                lengths = self.bounds[new + 1] - self.bounds[new]
                at = ragged(self.bounds[new], lengths)
                scores = np.add.reduceat(weight[self.terms[at]] * self.impacts[at], np.cumsum(lengths) - lengths)
                if len(best) == k:
                    enough = scores >= -best[-1][0]
                    new, scores = new[enough], scores[enough]
                best = sorted([*best, *((-s, i) for s, i in zip(scores.tolist(), self.ids[new].tolist(), strict=True) if s > 0)])[:k]
            read = upto
            # Documents further down that other lists have shown already lengthen the unbroken run.
            ahead = np.minimum(sizes - read, depth)
            unseen = np.append(~seen[self.listed[ragged(starts + read, ahead)]], True)
            firsts = np.flatnonzero(unseen)
            opens = np.cumsum(ahead) - ahead
            position = read + np.minimum(firsts[np.searchsorted(firsts, opens)] - opens, ahead)
            limit = int((times * np.where(position < sizes, self.falling[starts + position - 1], 0)).sum())
            if limit == 0 or (len(best) == k and -best[-1][0] > limit):
                break
            depth *= 2
        return best


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query``, ``rank``, ``id`` and ``score``.

    A term of which ``df`` of the ``N`` documents with terms know ``tf`` occurrences in a document of ``n`` terms adds
    ``w * (10**9 * tf div (1000 * tf + 8 * m))``, where ``w`` is ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` and ``m`` is
    ``25 + 75 * n`` over the mean length. It counts as often as the query repeats it. Equal scores are ranked by id.

    Queries and documents with NULL or no term find nothing and are not found. Different texts under one query id
    are searched as one text. Documents without an id count for the statistics but are not ranked; repeated rows
    are ranked each. Queries are answered in blocks of bounded size, each with one pass over all documents.
    """
    texts = docs.select(docs[id].cast("long").alias("doc"), docs[text].alias("text"))
    asked = queries.where(queries[query_text].isNotNull()).groupBy(queries[query].alias("query"))
    asked = asked.agg(F.array_join(F.array_sort(F.collect_set(queries[query_text])), " "))
    kind = queries.schema[query].dataType
    found = [_search_block(texts, block, k, kind) for block in _query_blocks(asked)]
    found = found or [docs.sparkSession.createDataFrame([], f"query {kind.simpleString()}, rank int, doc long, score long")]
    return reduce(DataFrame.union, found).toDF(query, "rank", id, "score")


def _search_block(texts: DataFrame, queries: list[tuple], k: int, kind: T.DataType) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in queries for t in terms}))}
    held = stored(_postings(texts, numbers), "postings")
    n_docs, n_terms = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    counted = [Counter(map(numbers.get, terms)) for _, terms in queries]
    asked = [(np.array(list(c.keys()), np.int64), np.array(list(c.values()), np.int64)) for c in counted]
    ids = pa.array([id for id, _ in queries], to_arrow_type(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, n, terms, counts = (c.to_numpy(zero_copy_only=False) if i < 2 else c for i, c in enumerate(batch.columns))
            bounds = terms.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            term, tf = (c.flatten().to_numpy().astype(np.int64) for c in (terms, counts))
            m = np.repeat(25 + 75 * n * n_docs // max(n_terms, 1), np.diff(bounds))
            lists = ImpactLists(doc, bounds, term, weights[term] * (10**9 * tf // (1000 * tf + 8 * m)), len(weights))
            best = [lists.search(t, times, k, b) for (t, times), b in zip(asked, best, strict=True)]
        row = np.repeat(np.arange(len(best)), [len(b) for b in best])
        scores, docs = (pa.array([x[i] for b in best for x in b], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), docs, scores], names=["query", "doc", "score"])

    candidates = held.where("doc is not null").mapInArrow(run, f"query {kind.simpleString()}, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "doc"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "doc", (-F.col("score")).alias("score"))
