"""Token counts by finite-state machines compiled from a BPE vocabulary.

Two deterministic transducers read a text. The first, in ``byte_level``, cuts it into
words: chunks of text yield state maps, which compose by a parallel prefix scan. The
second reads a word byte by byte, and each of its transitions carries the change in
the number of tokens, so the sum along the path is the count; no token is ever built.
Its states are compiled when a text first reaches them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyframe.llm.batches import add_from_text, text_bytes
from tallyframe.llm.byte_level import Vocabulary, Words, parse_vocabulary, read_tokenizer, split_words

#: Transitions and words kept by one process; beyond that they are compiled and counted anew.
MOST_TRANSITIONS = 1_000_000
MOST_WORDS = 1_000_000


class CountingMachine:
    """Maps words to their number of BPE tokens.

    BPE splits every prefix of a word in one way, and the last token of a prefix can
    follow the last token of the rest if no merge would ever cross the border between
    them. A state therefore lists the suffixes read so far that some longer token
    starts with; each comes with the last token before it and the difference in tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.pairs >> 32, vocabulary.pairs & 0xFFFFFFFF
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(zip(*(x.tolist() for x in ids), strict=True))}
        self.parts = {made: (*pair, rank) for (pair, rank), made in zip(self.merges.items(), vocabulary.made.tolist(), strict=True)}
        data, bounds = vocabulary.token_bytes.tobytes(), vocabulary.token_starts.tolist()
        #: Tree of token bytes: by node and next byte, the node below; and the token that ends at a node.
        self.below: dict[tuple[int, int], int] = {}
        self.token: dict[int, int] = {}
        self.inner = {0}
        for token in [*vocabulary.byte_ids.tolist(), *self.parts]:
            node = 0
            for byte in data[bounds[token] : bounds[token + 1]]:
                self.inner.add(node)
                node = self.below.setdefault((node, byte), len(self.below) + 1)
            self.token[node] = token
        self.edges: dict[int, list[tuple[int, float]]] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple] = [((0, -1, 0),)]
        self.number = {self.states[0]: 0}
        self.to: dict[int, tuple[int, int]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one end of a token while it is merged, with the rank at which each is merged away."""
        if (found := self.edges.get(2 * token + side)) is None:
            found, at, until = [], token, float("inf")
            while True:
                found.append((at, until))
                if at not in self.parts:
                    break
                until, at = self.parts[at][2], self.parts[at][side]
            self.edges[2 * token + side] = found
        return found

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two tokens alone. Of equal ranks, the leftmost merge comes first."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merges.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        longer, last = [], None
        for node, before, behind in self.states[state]:
            node = self.below.get((node, byte))
            if node is None:
                continue
            if last is None and (token := self.token.get(node)) is not None and (before < 0 or self.may_follow(before, token)):
                last = token, behind + 1
            if node in self.inner:
                longer.append((node, before, behind))
        token, more = last
        after = ((0, token, 0), *((node, before, behind - more) for node, before, behind in longer))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], more

    def count(self, word: bytes) -> int:
        state = total = 0
        to = self.to
        for byte in word:
            step = to.get(state << 8 | byte)
            if step is None:
                step = to[state << 8 | byte] = self._compile(state, byte)
            state, more = step
            total += more
        return total

    def count_words(self, words: Words, which: np.ndarray) -> np.ndarray:
        if len(self.to) > MOST_TRANSITIONS:
            self._forget()
        data, count = words.data.tobytes(), self.count
        starts, ends = words.starts[which], words.starts[which] + words.sizes[which]
        found = [count(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        return np.where(words.special[which] >= 0, 1, np.array(found, np.int64))


class Counter:
    """Counts the tokens of distinct words and remembers those of earlier blocks, up to a bound."""

    def __init__(self, content: bytes):
        self.machine = CountingMachine(parse_vocabulary(content))
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __call__(self, words: Words) -> np.ndarray:
        at = np.searchsorted(self.keys, words.keys)
        known = (np.append(self.keys, 0)[at] == words.keys) & (at < len(self.keys))
        counts = np.append(self.counts, 0)[at]
        new = np.flatnonzero(~known)
        counts[new] = self.machine.count_words(words, new)
        if len(self.keys) + len(new) > MOST_WORDS:
            self.keys, self.counts = words.keys, counts
        else:
            self.keys, self.counts = np.insert(self.keys, at[new], words.keys[new]), np.insert(self.counts, at[new], counts[new])
        return counts


@lru_cache(2)
def _counter(content: bytes) -> Counter:
    return Counter(content)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of every text.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library;
    the count is that of its ``encode`` without added special tokens, with the string of
    an added token inside a text counted as that one token. A NULL or empty text has 0
    tokens. Repeated rows and other columns stay as they are, except that a column
    named like ``into`` is replaced.
    """
    content = read_tokenizer(tokenizer)

    def run(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(column)
        words = split_words(parse_vocabulary(content), data, offsets)
        total = np.append(0, np.cumsum(_counter(content)(words)[words.which]))
        ends = np.append(0, np.cumsum(words.per_text))
        return [pa.array(np.diff(total[ends]), pa.int64())]

    return add_from_text(docs, text, {into: T.LongType()}, run)
