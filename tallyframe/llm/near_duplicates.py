"""Near-duplicate texts by SetSketch: group by registers, estimate by likelihood, verify on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import binary_array, ragged, text_blocks, text_bytes
from tallyframe.llm.byte_level import mix
from tallyframe.llm.checkpoints import checkpointed, in_few_parts
from tallyframe.llm.components import connected_components
from tallyframe.llm.shingles import shingle_sets

#: Registers of a sketch, and the base of their exponential scale: close to 1, so that different sets seldom agree.
REGISTERS = 256
BASE = 1.005
#: Registers in a band. Two sets of similarity 0.75 miss each other in all 51 bands once in a million pairs.
BAND = 5
#: A pair is dropped unverified when its estimate is this far below the limit: nine standard errors, one pair in 10 ** 18.
MARGIN = 0.25
#: Partners that a text is compared with in each round of merging groups.
FANS = (1, 2, 4)
#: Texts of one meeting that are compared in one task, twice over.
MEETING = 500
#: Texts in a bucket whose pairs are joined instead.
FEW = 12


def sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of sets: a row of ``REGISTERS`` small integers for each.

    Every element gives each register one value, in rising order over the registers in an
    order of its own; a register keeps the least value of all elements, on a logarithmic
    scale. The points of an element come in slices of rising value, so a set is finished
    (its minima are final) once every register holds a value from the slices seen.
    """
    n = len(bounds) - 1
    least = np.full(n * REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    seed = mix(sets + np.uint64(1))
    place, stride = (seed & np.uint64(255)).astype(np.int64), (seed >> np.uint64(8) & np.uint64(254)).astype(np.int64) + 1
    for part in range(REGISTERS):
        value = (mix(seed + np.uint64(part)) >> np.uint64(40)).astype(np.uint32) | np.uint32(part << 24)
        np.minimum.at(least, owner * REGISTERS + (place + part * stride & REGISTERS - 1), value)
        open_sets = least.reshape(n, REGISTERS).max(1) > np.uint32(part << 24 | 0xFFFFFF)
        going = open_sets[owner]
        if not going.any():
            break
        if going.mean() < 0.8:
            owner, seed, place, stride = owner[going], seed[going], place[going], stride[going]
    spread = -np.log1p(-(least.reshape(n, REGISTERS) + 0.5) / 2**32)
    return (1000 - np.log(spread) / np.log(BASE)).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Jaccard similarity under which the registers of two sketches, given the sizes of the sets, are most likely."""
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    j = np.linspace(0, min(u / v, v / u), 101)
    greater, less = int((a > b).sum()), int((a < b).sum())
    chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(u - v * j), chance(v - u * j)
    fit = greater * np.log(up) + less * np.log(down) + (len(a) - greater - less) * np.log(np.maximum(1 - up - down, 1e-12))
    return float(j[np.argmax(fit)])


def _described(docs: DataFrame, shingle: int, with_set: bool) -> DataFrame:
    """By document: size and digest of its shingle set, its sketch, and the set itself or the keys of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, 1):
                sets, bounds = shingle_sets(*text_bytes(block.column(1)), shingle)
                sizes = np.diff(bounds)
                total = lambda x: np.diff(np.append(np.uint64(0), np.cumsum(x))[bounds])
                digest = np.stack([total(mix(sets + np.uint64(7))), total(mix(sets ^ np.uint64(0xC2B2AE3D27D4EB4F)))], 1)
                made = [pa.array(sizes), binary_array(digest.view(np.uint8).ravel(), 16 * np.arange(len(sizes) + 1))]
                registers = sketches(sets, bounds)
                if with_set:
                    made.append(binary_array(registers.view(np.uint8).ravel(), 2 * REGISTERS * np.arange(len(sizes) + 1)))
                    packed = sets.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                    made.append(binary_array(packed.ravel(), 6 * bounds))
                else:
                    keys = np.stack([_band_key(registers, i) for i in range(REGISTERS // BAND)], 1)
                    flat = pa.array(keys.view(np.int64).ravel())
                    made.append(pa.ListArray.from_arrays(pa.array((REGISTERS // BAND * np.arange(len(sizes) + 1)).astype(np.int32)), flat))
                yield pa.RecordBatch.from_arrays([block.column(0), *made], names=names)

    last = "registers binary, shingles binary" if with_set else "bands array<long>"
    names = ["id", "size", "digest", *(["registers", "shingles"] if with_set else ["bands"])]
    return docs.mapInArrow(run, f"id long, size long, digest binary, {last}")


def _band_key(registers: np.ndarray, band: int) -> np.ndarray:
    """Hash of the registers of a band, with the band's number in the last six bits."""
    key = np.full(len(registers), band + 1, np.uint64)
    for i in range(band * BAND, (band + 1) * BAND):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + registers[:, i].astype(np.uint64))
    return key << np.uint64(6) | np.uint64(band)


def _verified(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of their union."""
    side = lambda c: described.select(F.col("id").alias(c), F.struct("registers", "shingles").alias(f"of_{c}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "of_a.*", F.col("of_b.registers").alias("r"), F.col("of_b.shingles").alias("s"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for registers, shingles, r, s in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                n, m = len(shingles) // 6, len(s) // 6
                guess = likely_similarity(np.frombuffer(registers, np.uint16), np.frombuffer(r, np.uint16), n, m)
                found.append(guess >= percent / 100 - MARGIN and _similar(_unpacked(shingles), _unpacked(s), percent))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, as arrays of different values, share at least ``percent`` of their union."""
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _with_met(members: DataFrame, rows: int) -> DataFrame:
    """``members``, of about so many rows, with ``met``, the number of texts that a text meets in all of its buckets."""
    crowds = members.groupBy("key").agg(F.count("*").alias("crowd"))
    met = in_few_parts(members.join(crowds, "key"), rows).groupBy("id").agg(F.sum("crowd").alias("met"))
    return in_few_parts(members.join(met, "id"), rows)


def _merge_round(members: DataFrame, described: DataFrame, percent: int, turn: int, fan: int) -> tuple[DataFrame, DataFrame]:
    """Compares each text with centres of its buckets; returns the links and the members under their new groups.

    In even turns the centre of a bucket is the text that meets the most others in all of its
    buckets: the original of a group of edited copies, which is closer to each than they are to
    one another. In odd turns it is any text of the bucket.
    """
    order: Column = F.xxhash64("id", F.lit(turn))
    rows = members.count()
    members = in_few_parts(members, rows)
    if turn % 2 == 0:
        members = _with_met(members, rows)
        order = F.struct(-F.col("met"), "id")
    centres = members.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.min_by(F.struct("id", "group"), order).alias("centre")
    ).where("low <> high")
    near = in_few_parts(members.join(centres, "key").where("group <> centre.group"), rows)
    near = near.groupBy(F.col("id").alias("a"), F.col("centre.id").alias("b")).agg(
        F.count("*").alias("n"), F.first("group").alias("group"), F.first("centre.group").alias("other")
    )
    # The few centres that share the most buckets with a text are the likeliest partners.
    near = in_few_parts(near, rows).groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "b", "group", "other")), False), 1, fan).alias("best"))
    near = checkpointed(in_few_parts(near.select("a", F.explode("best").alias("to")).select("a", "to.*"), rows))
    links = checkpointed(_verified(near, described, percent))
    met = in_few_parts(near.join(links, ["a", "b"]), rows)
    renamed = met.select(F.greatest("group", "other").alias("group"), F.least("group", "other").alias("new")).groupBy("group").agg(F.min("new").alias("new"))
    members = members.join(renamed, "group", "left").select("key", "id", F.coalesce("new", "group").alias("group"))
    return links, in_few_parts(members, rows)


def _links_across_groups(members: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all groups whose texts share a bucket and are similar.

    The pairs of a small bucket are joined. Larger buckets with the same hub, the text that meets
    the most others, hold much the same texts, which therefore come together once for all of them, dealt
    into parts of which two meet in one task. Texts of the largest group among them need no
    link to one another, so each of their parts only meets those of the other texts. Only links leave
    such a task, however many texts are alike without reaching the limit.
    """
    rows = members.count()
    members = in_few_parts(members, rows)
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    members = checkpointed(in_few_parts(members.join(sizes.select("key", "n"), "key"), rows))
    few = members.where(F.col("n") <= FEW)
    x, y = few.alias("x"), few.alias("y")
    pairs = x.join(y, F.expr("x.key = y.key and x.id < y.id and x.group <> y.group")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    many = members.where(F.col("n") > FEW).select("key", "id", "group")
    hubs = _with_met(many, rows).groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("hub"))
    meetings = checkpointed(in_few_parts(in_few_parts(many.join(hubs, "key").select("hub", "id", "group"), rows).distinct(), rows))
    largest = meetings.groupBy("hub", "group").agg(F.count("*").alias("n")).groupBy("hub").agg(
        F.max(F.struct("n", "group")).alias("largest"), (F.sum("n") - F.max("n")).alias("others")
    ).where("others > 0")
    own_parts, other_parts = (F.ceil(n / MEETING).cast("int") for n in (F.col("largest.n"), F.col("others")))
    inside = F.col("group") == F.col("largest.group")
    # The parts of the largest group are numbered after the others, which meet all parts.
    part = F.when(inside, other_parts + F.pmod(F.hash("id"), own_parts)).otherwise(F.pmod(F.hash("id"), other_parts))
    met = F.sequence(F.lit(0), F.when(inside, other_parts).otherwise(other_parts + own_parts) - 1)
    dealt = meetings.join(largest, "hub").select("hub", "id", "group", part.alias("own"), F.explode(met).alias("other"))
    dealt = in_few_parts(dealt.select("hub", "id", "group", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")), rows)
    dealt = dealt.join(described.select("id", "registers", "shingles"), "id")

    def meet(texts: pd.DataFrame) -> pd.DataFrame:
        registers = np.frombuffer(b"".join(texts["registers"]), np.uint16).reshape(len(texts), REGISTERS)
        ids, groups, own = (texts[c].to_numpy(copy=True) for c in ("id", "group", "own"))
        apart = texts["i"].iloc[0] != texts["j"].iloc[0]
        sizes = np.array([len(x) // 6 for x in texts["shingles"]])
        starts = np.cumsum(sizes) - sizes
        elements = np.unique(_unpacked(b"".join(texts["shingles"])), return_inverse=True)[1]
        held = np.zeros(len(elements), np.int64)
        found = []
        for a in range(len(texts) - 1):
            rest = np.arange(a + 1, len(texts))
            rest = rest[(groups[rest] != groups[a]) & ((own[rest] != own[a]) if apart else True)]
            likely = rest[(registers[rest] == registers[a]).mean(1) >= percent / 100 - MARGIN]
            if not len(likely):
                continue
            own_elements = elements[starts[a] : starts[a] + sizes[a]]
            held[own_elements] = 1
            shared = np.add.reduceat(held[elements[ragged(starts[likely], sizes[likely])]], np.cumsum(sizes[likely]) - sizes[likely])
            held[own_elements] = 0
            for b in likely[100 * shared >= percent * (sizes[a] + sizes[likely] - shared)]:
                # Groups that a link has just joined need no other one.
                if groups[b] != groups[a]:
                    found.append((ids[a], ids[b]))
                    groups[groups == groups[b]] = groups[a]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return _verified(pairs, described, percent).union(dealt.groupBy("hub", "i", "j").applyInPandas(meet, "a long, b long"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate texts: ``id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked when their sets of word shingles (``shingle`` words, A-Z in
    lower case) share at least ``percent`` of their union. ``component_id`` is the
    smallest id that a document reaches over links, itself included, and ``kept`` marks
    the document of that id. A shorter text has its whole word sequence as its one
    shingle; a text without words, empty or NULL has none and is linked with nothing.
    Rows that share an id count as one document, linked if any of their texts are, and
    repeated rows repeat in the result. A row without an id is not compared: its
    ``component_id`` is NULL and it is kept.

    Equal sets are merged first. Sets that agree in a band of registers are candidates;
    those of large buckets are compared with a few common centres before any others, and
    after that only with candidates outside the group they have joined.
    """
    texts = docs.select(docs[id].cast("long").alias("id"), docs[text].alias("text"))
    described = checkpointed(_described(texts, shingle, False))
    own = described.where("size > 0 and id is not null")
    first = own.groupBy("digest").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    first = checkpointed(first)
    buckets = first.select(F.explode("bands").alias("key"), F.col("first").alias("id"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key")
    members = checkpointed(buckets.join(shared, "key").select("key", "id", F.col("id").alias("group")))
    wanted = members.select("id").distinct()
    full = checkpointed(_described(texts.join(wanted, "id", "left_semi").dropDuplicates(), shingle, True))
    same = own.join(first.select("digest", "first"), "digest").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = same
    for turn, fan in enumerate(FANS):
        more, members = _merge_round(members, full, percent, turn, fan)
        members = checkpointed(members)
        links = links.union(more)
    links = links.union(_links_across_groups(members, full, percent))
    found = connected_components(links)
    component = F.coalesce("component", "id")
    return described.join(found, "id", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
