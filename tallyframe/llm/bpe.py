"""BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

The leaves of a word's tree hold the merge rank of each token with its right
neighbour, ties broken by position, so the root always names the leftmost merge of
the lowest rank. Applying it changes three leaves, each carried up its path to the
root, until no pair can merge. The trees of all distinct words of a block advance
together, one merge a step, as rows of one array.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyframe.llm.batches import add_from_text, binary_array, ragged, text_bytes
from tallyframe.llm.byte_level import Vocabulary, Words, parse_vocabulary, read_tokenizer, split_words

#: Cells of a group of trees that advance together.
TREE_CELLS = 1 << 16


def merge_rows(vocabulary: Vocabulary, tokens: np.ndarray) -> np.ndarray:
    """Merges each row of a token matrix as far as it goes; places merged away or unused are -1.

    Rows hold their tokens at the front, then -1; the number of columns is a power of two.
    """
    n, width = tokens.shape
    none = len(vocabulary.pairs)
    kind = np.int32 if (none + 1) * width < 1 << 31 else np.int64
    no_merge = np.iinfo(kind).max
    # All arrays are flat; a row of tokens and links has one place more, for "no neighbour".
    own = np.arange(n)[:, None] * (width + 1)
    tokens = np.hstack([tokens.astype(np.int32), np.full((n, 1), -1, np.int32)])
    after = (own + np.minimum(np.arange(1, width + 2), width)).ravel()
    before = (own + np.append(width, np.arange(width))).ravel()

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        rank = vocabulary.rank_of(left, right)
        return np.where(rank < none, rank.astype(kind) * kind(width) + place, no_merge).astype(kind)

    tree = np.empty((n, 2 * width), kind)
    tree[:, width:] = leaf(tokens[:, :-1], tokens[:, 1:], np.arange(width, dtype=kind))
    level = width // 2
    while level:
        np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2], out=tree[:, level : 2 * level])
        level //= 2
    tree, tokens = tree.ravel(), tokens.ravel()
    rows = np.flatnonzero(tree[1 :: 2 * width] < no_merge)
    while len(rows):
        rank, column = np.divmod(tree[rows * 2 * width + 1], kind(width))
        base = rows * (width + 1)
        place = base + column
        gone = after[place]
        follower, leader = after[gone], before[place]
        tokens[place], tokens[gone] = vocabulary.made[rank], -1
        after[place], before[follower] = follower, place
        leader = np.where(leader == base + width, place, leader)
        changed = np.concatenate([leader, place, gone])
        column = changed - np.tile(base, 3)
        root = np.tile(rows * 2 * width, 3)
        node = column + width
        tree[root + node] = leaf(tokens[changed], tokens[after[changed]], column.astype(kind))
        for _ in range(width.bit_length() - 1):
            node >>= 1
            below = root + 2 * node
            tree[root + node] = np.minimum(tree[below], tree[below + 1])
        rows = rows[tree[rows * 2 * width + 1] < no_merge]
    return tokens.reshape(n, width + 1)[:, :-1]


@dataclass
class Encoded:
    """Tokens of distinct words by the words' hashes, which rise: word i has ``tokens[starts[i] : starts[i] + counts[i]]``."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray

    def take(self, which: np.ndarray) -> Encoded:
        counts = self.counts[which]
        ends = np.cumsum(counts)
        return Encoded(self.keys[which], ends - counts, counts, self.tokens[ragged(self.starts[which], counts)])


def merge_words(vocabulary: Vocabulary, words: Words, new: np.ndarray) -> Encoded:
    """Encodes the distinct words whose numbers are in ``new``."""
    special, new_sizes = words.special[new], words.sizes[new]
    new_sizes = np.where(special < 0, new_sizes, 0)
    order, parts = [np.flatnonzero(special >= 0)], [special[special >= 0]]
    counts = np.ones(len(new), np.int64)
    width, shorter = 1, 0
    while shorter < new_sizes.max(initial=0):
        group = np.flatnonzero((new_sizes > shorter) & (new_sizes <= width))
        at_once = max(1, TREE_CELLS // width)
        for some in (group[i : i + at_once] for i in range(0, len(group), at_once)):
            place = np.arange(width)
            used = place < new_sizes[some, None]
            at = np.where(used, words.starts[new[some], None] + place, 0)
            tokens = np.where(used, vocabulary.byte_ids[words.data[at]], -1)
            if width > 1:
                tokens = merge_rows(vocabulary, tokens)
            counts[some] = (tokens >= 0).sum(1)
            parts.append(tokens[tokens >= 0])
            order.append(some)
        width, shorter = 2 * width, width
    order = np.concatenate(order)
    starts = np.empty(len(counts), np.int64)
    starts[order] = np.cumsum(counts[order]) - counts[order]
    return Encoded(words.keys[new], starts, counts, np.concatenate(parts).astype(np.int32))


class Encoder:
    """Encodes blocks of words and remembers the words of earlier blocks, up to a bound."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 250_000):
        self.vocabulary, self.remembered = vocabulary, remembered
        none = np.zeros(0, np.int64)
        self.seen = Encoded(none.astype(np.uint64), none, none, none.astype(np.int32))

    def __call__(self, words: Words) -> Encoded:
        """The tokens of all distinct words of a block, in their order."""
        seen = self.seen
        at = np.searchsorted(seen.keys, words.keys)
        known = np.append(seen.keys, 0)[at] == words.keys
        known &= at < len(seen.keys)
        fresh = merge_words(self.vocabulary, words, np.flatnonzero(~known))
        both = Encoded(
            np.concatenate([seen.keys, fresh.keys]), np.concatenate([seen.starts, fresh.starts + len(seen.tokens)]),
            np.concatenate([seen.counts, fresh.counts]), np.concatenate([seen.tokens, fresh.tokens]),
        )
        at[~known] = len(seen.keys) + np.arange(len(fresh.keys))
        own = both.take(at)
        self.seen = own if len(both.keys) > self.remembered else both.take(np.argsort(both.keys, kind="stable"))
        return own


@lru_cache(2)
def _encoder(content: bytes) -> Encoder:
    return Encoder(parse_vocabulary(content))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of every text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library.
    The ids are those of its ``encode`` without added special tokens; the string of an
    added token inside a text becomes that token. A NULL text has no tokens. Rows are
    handled on their own: repeated rows and other columns stay as they are, except
    that a column named like ``into`` is replaced.
    """
    content = read_tokenizer(tokenizer)

    def run(column: pa.Array) -> list[pa.Array]:
        vocabulary = parse_vocabulary(content)
        data, offsets = text_bytes(column)
        words = split_words(vocabulary, data, offsets)
        own = _encoder(content)(words)
        used = own.counts[words.which]
        tokens = own.tokens[ragged(own.starts[words.which], used)]
        ends = np.append(0, np.cumsum(used))[np.append(0, np.cumsum(words.per_text))]
        return [binary_array(tokens.astype("<u4").view(np.uint8), 4 * ends)]

    return add_from_text(docs, text, {into: T.BinaryType()}, run)


def decode(docs: DataFrame, tokenizer: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """``docs`` with the text of packed token ids, as ``encode`` makes them.

    Added tokens appear as their strings, bytes that are not UTF-8 as U+FFFD, and a
    NULL or empty list of tokens as the empty text. A column named like ``into`` is replaced.
    """
    content = read_tokenizer(tokenizer)

    def run(column: pa.Array) -> list[pa.Array]:
        vocabulary = parse_vocabulary(content)
        packed, offsets = text_bytes(column)
        ids = np.ascontiguousarray(packed).view("<u4").astype(np.int64)
        sizes = np.diff(vocabulary.token_starts)[ids]
        data = vocabulary.token_bytes[ragged(vocabulary.token_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[offsets // 4].tolist()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return [pa.array(texts, pa.string())]

    return add_from_text(docs, tokens, {into: T.StringType()}, run)
