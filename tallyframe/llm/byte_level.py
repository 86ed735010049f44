"""Byte-level BPE vocabularies and the finite-state machine that cuts texts into pretokens.

A byte-level tokenizer first cuts a text into pretokens (a word with the space
before it, a run of digits, a contraction such as ``'re``, a run of white space)
and then merges pairs inside each pretoken. The cut is a regular language, so it
runs here as a deterministic transducer: every transition says whether a pretoken
starts before the character just read. A text is dealt into chunks; each chunk
yields a map from the state it is entered in to the state it is left in, maps
compose by a parallel prefix scan, and all chunks then run at once from their
known entry states.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

#: Characters in a chunk of the transducer's run.
CHUNK = 128

# Input symbols: letter, number, other; apostrophe that may open a contraction of
# two or three characters; white space before more white space; last white space of
# a run before a text character, once for the blank and once for the rest.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BLANK, LAST = range(8)
# States: at a fresh start, inside a run of one kind, after a blank that joins the
# next pretoken, one or two characters before the end of a contraction.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINED, ONE_LEFT, TWO_LEFT = range(8)


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a pretoken starts here" by (symbol, state); symbols from 8 on also open a new text."""
    to, cut = np.zeros((16, 8), np.uint8), np.zeros((16, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: IN_SPACE}
    for symbol in range(8):
        for state in range(8):
            if state in (ONE_LEFT, TWO_LEFT):
                to[symbol, state], cut[symbol, state] = (START if state == ONE_LEFT else ONE_LEFT), False
            elif symbol in runs:
                to[symbol, state] = runs[symbol]
                cut[symbol, state] = state != runs[symbol] and (state != JOINED or symbol == SPACE)
            elif symbol in (SHORT, LONG):
                joins = state in (JOINED, IN_OTHERS)
                to[symbol, state] = IN_OTHERS if joins else ONE_LEFT if symbol == SHORT else TWO_LEFT
                cut[symbol, state] = not joins
            else:
                to[symbol, state], cut[symbol, state] = (JOINED if symbol == BLANK else START), True
        to[symbol + 8], cut[symbol + 8] = to[symbol, START], True
    return to, cut


def _state_maps(to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All maps from entry to exit state that any text can have, and the table that composes two of them.

    They are few, so a chunk's map is one small number and reading a character one
    look-up, whatever the number of states.
    """
    known = {tuple(range(8)): 0}
    for row in to:
        known.setdefault(tuple(row.tolist()), len(known))
    queue = list(known)
    for m in queue:
        for row in to:
            if (after := tuple(row[list(m)].tolist())) not in known:
                known[after] = len(known)
                queue.append(after)
    maps = np.array(list(known), np.uint8)
    then = np.array([[known[tuple(b[a].tolist())] for b in maps] for a in maps], np.uint16)
    return maps, then


TO, CUT = _machine()
MAPS, THEN = _state_maps(TO)
#: The map of each symbol.
SYMBOL_MAP = np.array([next(i for i, m in enumerate(MAPS) if (m == row).all()) for row in TO], np.uint16)


#: Letters and numbers that Unicode 16 added; the tokenizers know them, Python's own tables may not yet.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    of = {"L": LETTER, "N": NUMBER}
    for i in range(0x110000):
        if (kind := of.get(unicodedata.category(chr(i))[0])) is not None:
            kinds[i] = kind
    for kind, added in ((LETTER, NEW_LETTERS), (NUMBER, NEW_NUMBERS)):
        for low, high in added:
            kinds[low : high + 1] = kind
    kinds[[9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def _symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Input symbols of code points; ``first`` marks those that open a text."""
    kinds = character_kinds()[points]
    symbols = kinds.copy()
    same = lambda k: np.append(~first[k:], np.zeros(min(k, len(first)), bool))
    after = lambda a, k, fill: np.append(a[k:], np.full(min(k, len(a)), fill, a.dtype))
    follows = same(1)
    last = (kinds == SPACE) & follows & (after(kinds, 1, OTHER) != SPACE)
    symbols[last] = np.where(points[last] == 32, BLANK, LAST)
    at = np.flatnonzero((points == 39) & follows)
    if len(at):
        one = points[at + 1]
        symbols[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        at = at[same(2)[at]]
        pair = points[at + 1].astype(np.int64) << 32 | points[at + 2] if len(at) else np.zeros(0, np.int64)
        symbols[at[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return symbols + 8 * first.astype(np.uint8)


def pretoken_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each code point opens a pretoken; ``first`` marks those that open a text."""
    n = len(points)
    chunks = -(-n // CHUNK)
    symbols = np.zeros(chunks * CHUNK, np.uint8)
    symbols[:n] = _symbols(points, first)
    columns = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T)
    read = np.ascontiguousarray(THEN[:, SYMBOL_MAP].T).ravel()  # by symbol, then map so far
    chunk_map = np.zeros(chunks, np.uint16)
    for column in columns:
        chunk_map = read.take(column * np.uint16(len(MAPS)) + chunk_map)
    step = 1
    while step < chunks:  # after each pass, an entry covers the 2 * step chunks up to its own
        chunk_map[step:] = THEN[chunk_map[:-step], chunk_map[step:]]
        step *= 2
    state = np.append(np.uint8(START), MAPS[chunk_map[:-1], START])
    to, cut = TO.ravel(), CUT.ravel()
    starts = np.empty((CHUNK, chunks), bool)
    for i, column in enumerate(columns):
        at = column * np.uint8(8) + state
        starts[i], state = cut.take(at), to.take(at)
    return starts.T.ravel()[:n]


@dataclass
class Words:
    """The pretokens of a block: every distinct one once, and where each stands.

    ``data[starts[i] : starts[i] + sizes[i]]`` are the bytes of distinct pretoken i and
    ``keys[i]``, in rising order, is their 64-bit hash;
    ``which`` names the pretokens in text order and ``per_text`` counts them by text.
    Added tokens keep their id in ``special`` (else -1).
    """

    data: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    special: np.ndarray
    which: np.ndarray
    per_text: np.ndarray


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    up, down = np.full(n, base, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def run_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs, all from one running sum over the block."""
    up, down = _powers(1 << max(20, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[starts + sizes] - total[starts]) * down[starts] + sizes.astype(np.uint64))


@dataclass(frozen=True)
class Vocabulary:
    """Merges and token bytes of a byte-level BPE tokenizer."""

    pairs: np.ndarray  # left * 2**32 + right of every merge, by rank
    made: np.ndarray  # token made by the merge of each rank
    byte_ids: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    added: dict[bytes, int]

    @cached_property
    def _slots(self) -> np.ndarray:
        """Open hash table: the rank of a merge in the first free slot from its own on, the number of merges in free ones."""
        slots = np.full(1 << (4 * len(self.pairs)).bit_length(), len(self.pairs), np.int32)
        left, slot = np.arange(len(self.pairs)), _slot(self.pairs, len(slots))
        while len(left):
            free = slots[slot] == len(self.pairs)
            slots[slot[free]] = left[free]
            rest = slots[slot] != left
            left, slot = left[rest], (slot[rest] + 1) & (len(slots) - 1)
        return slots

    @cached_property
    def _known(self) -> np.ndarray:
        return np.append(self.pairs, 0)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, or the number of merges where a pair has none."""
        key = (left.astype(np.int64) << 32 | right).ravel()  # -1 on either side makes a key that no merge has
        slot = _slot(key, len(self._slots))
        rank = self._slots[slot]
        other = np.flatnonzero((self._known[rank] != key) & (rank < len(self.pairs)))
        while len(other):
            slot[other] = (slot[other] + 1) & (len(self._slots) - 1)
            rank[other] = self._slots[slot[other]]
            other = other[(self._known[rank[other]] != key[other]) & (rank[other] < len(self.pairs))]
        return rank.reshape(left.shape)


def _slot(key: np.ndarray, slots: int) -> np.ndarray:
    mixed = (key ^ key >> 25).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(2)
def parse_vocabulary(content: bytes) -> Vocabulary:
    """Reads a ``tokenizers`` JSON file of a byte-level BPE model; other kinds raise ``ValueError``."""
    file = json.loads(content)
    model, pre = file["model"], file["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
    odd_added = [a for a in file["added_tokens"] if a["single_word"] or a["lstrip"] or a["rstrip"] or a["normalized"]]
    if not plain or pre["add_prefix_space"] or file["normalizer"] or odd_added or model.get("ignore_merges"):
        raise ValueError("not a plain byte-level BPE tokenizer")
    ids, byte_of = model["vocab"], printable_bytes()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    added = {a["content"].encode(): a["id"] for a in file["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    for token, i in added.items():
        tokens[i] = token
    byte_ids = np.zeros(256, np.int64)
    for c, b in byte_of.items():
        byte_ids[b] = ids[c]
    return Vocabulary(
        keys, np.array([ids[a + b] for a, b in merges], np.int64), byte_ids,
        np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]), added,
    )


def read_tokenizer(path: str) -> bytes:
    """Content of a tokenizer file, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def split_words(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Cuts the texts between the offsets into pretokens and finds the distinct ones."""
    n = len(data)
    first = np.zeros(n + 1, bool)
    first[offsets[:-1]] = True
    special_at, special_id, special_size = [], [], []
    if vocabulary.added:
        raw, pattern = data.tobytes(), b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
        if any(token in raw for token in vocabulary.added):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                for m in re.finditer(pattern, raw[a:b]):
                    special_at.append(a + m.start())
                    special_id.append(vocabulary.added[m[0]])
                    special_size.append(len(m[0]))
            first[special_at] = True
            first[np.add(special_at, special_size).astype(np.int64)] = True
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    if len(points) != len(lead):
        raise ValueError("a text is not valid UTF-8")
    starts = lead[pretoken_starts(points, first[lead])] if n else np.zeros(0, np.int64)
    special = np.full(len(starts), -1, np.int64)
    if special_at:
        inside = np.zeros(n + 1, np.int8)
        np.add.at(inside, special_at, 1)
        np.add.at(inside, np.add(special_at, special_size), -1)
        opens = np.isin(starts, special_at)
        keep = opens | (np.cumsum(inside)[starts] == 0)
        starts = starts[keep]
        special = np.full(len(starts), -1, np.int64)
        special[np.searchsorted(starts, special_at)] = special_id
    sizes = np.diff(np.append(starts, n))
    keys = run_hashes(data, starts, sizes)
    if special_at:
        keys[special >= 0] = mix(special[special >= 0].astype(np.uint64))
    keys, one, which = np.unique(keys, return_index=True, return_inverse=True)
    bounds = np.searchsorted(starts, offsets)
    return Words(data, keys, starts[one], sizes[one], special[one], which, np.diff(bounds))
