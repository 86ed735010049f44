"""Places in long texts, at a cost that grows with the text and not with its square.

Array functions copy what they extend, and reading from the middle of a text starts at its
beginning. So numbers are added up in blocks, and texts are read in pieces of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.llm.words import bound

#: Numbers added up at a time, and characters in a piece of text.
BLOCK = 64
PIECE = 256


def running(numbers: Column, join: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each of an array's whole numbers, ``join`` (such as a sum or a maximum) of 0 and all numbers before it."""

    def within(block: Column) -> Column:
        step = lambda so_far, x: F.struct(join(so_far["at"], x).alias("at"), F.concat(so_far["all"], F.array(so_far["at"])).alias("all"))
        return F.aggregate(block, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")), step, lambda x: x["all"])

    if not levels:
        return within(numbers)

    def over(blocks: Column) -> Column:
        before = running(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), join)), join, levels - 1)
        return F.flatten(F.zip_with(F.transform(blocks, within), before, lambda block, at: F.transform(block, lambda x: join(at, x))))

    blocks = lambda all: F.transform(F.sequence(F.lit(0), F.size(all), F.lit(BLOCK)), lambda at: F.slice(all, at + 1, BLOCK))
    return bound(numbers, lambda all: bound(blocks(all), over))


def pieces(text: Column) -> Column:
    """A text in pieces of ``PIECE`` characters, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text in ``pieces``; nothing if ``end`` is not after ``start``."""
    first = F.floor(start / PIECE).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.floor(end / PIECE).cast("int") - first + 1), "")
    return F.when(end > start, F.substring(near, start - first * PIECE + 1, end - start)).otherwise("")


def replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """A text with other text in place of ``spans``, an array of structs with ``start`` and ``end`` in order of ``start``.

    ``by`` gets a span and the place up to which earlier spans reach, and returns what stands for
    the span's characters from there on.
    """

    def joined(spans: Column, parts: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), lambda at, end: F.greatest(at, end))
        changed = F.zip_with(spans, ends, lambda s, at: F.concat(cut(parts, at, s["start"]), by(s, at)))
        tail = F.aggregate(spans, F.lit(0), lambda at, s: F.greatest(at, s["end"]))
        return F.concat(F.array_join(changed, ""), cut(parts, tail, F.length(text)))

    return F.when(F.size(spans) > 0, bound(spans, lambda all: bound(pieces(text), lambda parts: joined(all, parts)))).otherwise(text)
