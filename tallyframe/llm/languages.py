"""Language identification as a mixture of languages, fitted to each text by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.batches import add_from_text, text_blocks
from tallyframe.llm.byte_level import LETTER, character_kinds

#: Hash buckets for character trigrams.
GRAMS = 4096
#: Texts whose trigram counts stand in memory at once.
AT_ONCE = 512
STEPS = 30


@lru_cache(1)
def _folded() -> np.ndarray:
    """Letters in lower case by code point; everything else is a blank."""
    points = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x2000):
        low = chr(i).lower()
        if len(low) == 1:
            points[i] = ord(low)
    points[character_kinds() != LETTER] = 32
    return points


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """Trigrams of letters and word borders by text and hash bucket."""
    texts = [t or "" for t in texts]
    points = _folded()[np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    a, b, c = points[:-2], points[1:-1], points[2:]
    word = b != 32
    bucket = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA6B) ^ c * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    flat = owner[: len(word)][word] * GRAMS + bucket[word]
    return np.bincount(flat, minlength=len(texts) * GRAMS).reshape(len(texts), GRAMS)


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities of every language: one row for each name."""

    names: tuple[str, ...]
    chances: np.ndarray


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learns trigram frequencies from every row that has both a text and a language.

    Only one count for each language and hash bucket reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in text_blocks(batch, 0):
                texts, languages = block.column(0).to_pylist(), np.array(block.column(1).to_pylist(), object)
                for i in range(0, len(texts), AT_ONCE):
                    counts, some = gram_counts(texts[i : i + AT_ONCE]), languages[i : i + AT_ONCE]
                    for name in set(some):
                        totals[name] = totals.get(name, 0) + counts[some == name].sum(0)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["name", "gram", "n"])

    known = docs.select(docs[text].alias("text"), docs[language].cast("string").alias("name")).dropna()
    rows = known.mapInArrow(count, "name string, gram long, n long").groupBy("name", "gram").agg(F.sum("n")).collect()
    names = tuple(sorted({r[0] for r in rows}))
    counts = np.full((len(names), GRAMS), 0.5)
    for name, gram, n in rows:
        counts[names.index(name), gram] += n
    return LanguageModel(names, counts / counts.sum(1, keepdims=True))


def mixtures(counts: np.ndarray, chances: np.ndarray, penalty: float) -> np.ndarray:
    """Share of each language in each text; languages that do not pay for themselves have none.

    A set of k languages costs ``penalty * (k - 1) * log(n)`` for n trigrams. One
    language alone wins at once where no mixture could gain more than that: the
    likelihood is concave, so its slope at the single language bounds the gain.
    """
    total = counts.sum(1)
    cost = penalty * np.log(np.maximum(total, 2))
    alone = counts @ np.log(chances).T
    best = alone.argmax(1)
    shares = np.eye(len(chances))[best]
    gain = np.empty(len(counts))
    for k in range(len(chances)):
        own = best == k
        gain[own] = (counts[own] @ (chances / chances[k]).T).max(1) - total[own]
    rest = np.flatnonzero(gain > cost)
    if not len(rest):
        return shares
    few, value = counts[rest].astype(np.float64), alone[rest].max(1)
    allowed = np.ones((len(rest), len(chances)), bool)
    for size in range(len(chances), 1, -1):
        part = allowed / allowed.sum(1, keepdims=True)
        for _ in range(STEPS):
            part = part * ((few / np.maximum(part @ chances, 1e-300)) @ chances.T) / total[rest, None]
        fit = (few * np.log(np.maximum(part @ chances, 1e-300))).sum(1) - cost[rest] * (size - 1)
        better = fit > value
        shares[rest[better]], value[better] = part[better], fit[better]
        weakest = np.where(allowed, part, np.inf).argmin(1)
        allowed[np.arange(len(rest)), weakest] = False
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 3.0) -> DataFrame:
    """``docs`` with the languages of every text.

    Adds ``lang_pred``, the language with the largest share; ``score``, that share; and
    ``lang_shares``, the shares of all languages found, largest first. A text without a letter, an empty
    or NULL one, or any text where no language was learned is ``und`` with score 0.
    Equal shares go to the first name. Repeated rows and other columns stay as they
    are, except that columns with the new names are replaced.
    """

    def run(column: pa.Array) -> list[pa.Array]:
        texts, names, scores, found = column.to_pylist(), [], [], []
        for i in range(0, len(texts), AT_ONCE):
            counts = gram_counts(texts[i : i + AT_ONCE])
            shares = mixtures(counts, model.chances, penalty) if model.names else np.zeros((len(counts), 1))
            for row, any_letter in zip(shares, counts.any(1) & bool(model.names), strict=True):
                order = np.argsort(-row, kind="stable") if any_letter else []
                named = [(model.names[k], float(min(row[k], 1.0))) for k in order if row[k] > 0]
                names.append(named[0][0] if named else "und")
                scores.append(named[0][1] if named else 0.0)
                found.append([{"lang": a, "share": b} for a, b in named])
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]

    share = T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])
    return add_from_text(docs, text, {"lang_pred": T.StringType(), "score": T.DoubleType(), "lang_shares": T.ArrayType(share)}, run)
