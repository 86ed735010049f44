"""Packing of token sequences into windows of fixed length by the sum-of-squares rule.

Open windows are counted by the room they have left. Each document goes where the sum of the
squared counts becomes smallest, which keeps the rooms varied, so that later documents find one
that fits exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.batches import binary_array, ragged, text_blocks, text_bytes
from tallyframe.llm.checkpoints import checkpointed

#: Tokens in a window.
CAPACITY = 4096
#: Pieces that are packed together in one task. All groups are filled alike, so each leaves only a few windows part empty.
GROUP = 1 << 17
#: Runs and words whose tokens a worker remembers at once.
KNOWN_RUNS = 1 << 20
#: Symbols that the vocabulary always parts from letters.
MARKS = b"!#$%&*+,-./:;=?"
BLANK, LETTER, MARK, OTHER = range(4)
#: What each byte of a text is.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = BLANK
KINDS[list(range(ord("a"), ord("z") + 1)) + list(range(ord("A"), ord("Z") + 1))] = LETTER
KINDS[list(MARKS)] = MARK


class WordEncoder:
    """Token ids of texts under a vocabulary that never reaches across blanks, remembered by run.

    The vocabulary ignores the case of letters, always parts letters from the symbols in ``MARKS``, and
    names the tokens that end a run of either with ``</w>``. Words of A-Z and marks are therefore cut into
    runs of either, other words stay whole. The different runs of a block are looked up once each, new
    ones are encoded many in one call and told apart by those tokens.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        vocabulary = self.library.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.runs: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the n + 1 offsets between them; NULL counts as empty."""
        raw, bounds = text_bytes(texts)
        places, found = _runs(raw, bounds)
        found = found.dictionary_encode()
        names = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.runs) > KNOWN_RUNS:
            self.runs.clear()
        known = list(map(self.runs.get, names))
        new = [i for i, ids in enumerate(known) if ids is None]
        self._learn([names[i] for i in new])
        for i in new:
            known[i] = self.runs[names[i]]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        run = found.indices.to_numpy()
        ids = np.frombuffer(b"".join(known), "<u4")[ragged((np.cumsum(sizes) - sizes)[run], sizes[run])]
        return ids, np.append(0, np.cumsum(sizes[run]))[np.searchsorted(places, bounds)]

    def _learn(self, new: list[bytes]) -> None:
        plain = [run for run in new if run.isalpha() or not run.strip(MARKS) or run.decode().isalpha()]
        ids = self._ids([b" ".join(plain[i : i + 100]) for i in range(0, len(plain), 100)])[0]
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) == len(plain):
            self.runs.update(_cut(plain, ids, ends))
        # Besides words of both, letters that only one of Python and the library knows.
        other = [word for word in new if word not in self.runs]
        self.runs.update(_cut(other, *self._ids(other)))

    def _ids(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all lines in a row, and where each line's end."""
        made = [line.ids for line in self.library.encode_batch_fast([line.decode() for line in lines], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(made), "<u4"), np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))


def _runs(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Places and bytes, A-Z in lower case, of the runs in texts that lie in a row between ``bounds``."""
    kind = KINDS[raw]
    filled = kind != BLANK
    begins = np.zeros(len(raw) + 1, bool)
    begins[bounds] = True
    begins = begins[:-1]
    words = np.flatnonzero(filled & (begins | ~np.append(False, filled[:-1])[: len(raw)]))
    if len(words):
        mixed = np.maximum.reduceat(kind, words) == OTHER
        kind[words[0] :][np.repeat(mixed, np.diff(np.append(words, len(raw))))] = OTHER
    starts = begins | np.append(True, kind[1:] != kind[:-1])[: len(raw)]
    starts[words] = True
    starts &= filled
    lowered = raw | ((kind == LETTER).astype(np.uint8) << 5)
    return np.flatnonzero(starts), binary_array(lowered[filled], np.append(np.flatnonzero(starts[filled]), filled.sum()))


def _cut(names: list, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """Each name with its bytes of ``ids``, which follow each other and end at ``ends``."""
    data, stops = ids.tobytes(), (4 * ends).tolist()
    return ((name, data[start:stop]) for name, start, stop in zip(names, [0, *stops], stops, strict=False))


@lru_cache(1)
def _word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(path)


def cut_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int = CAPACITY, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``id``, ``piece``, ``start``, ``length`` and ``tokens`` of each.

    Every document is encoded whole, NULL as an empty text, and followed by the token ``end``, so
    each has at least one piece. Only documents over the capacity are cut. ``start`` counts
    the document's tokens before the piece, ``piece`` its pieces; ``tokens`` holds little-endian
    unsigned 32-bit integers. Repeated rows give repeated pieces.
    """
    names = ["id", "piece", "start", "length", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer)
        for batch in batches:
            for block in text_blocks(batch, 1):
                ids, bounds = encoder.encode(block.column(1))
                ids = np.insert(ids, bounds[1:], end)
                sizes = np.diff(bounds) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                tokens = binary_array(ids.view(np.uint8), 4 * np.append(0, np.cumsum(length)))
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length), tokens], names=names
                )

    kind = docs.schema[id].dataType.simpleString()
    made = docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(run, f"id {kind}, piece int, start long, length long, tokens binary")
    return made.withColumnRenamed("id", id)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each length, from 1 to ``capacity``, longest first.

    Using room ``g`` for length ``s`` moves one window from count ``g`` to count ``g - s``; full
    windows are not counted. Of equally good rooms the smallest is taken. A new window is
    opened only when no open one has room: all lengths are known, so no window is kept for later ones.
    """
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity)]
    count = np.zeros(capacity, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = capacity
        if size < capacity:
            # Half the change of the sum of squares, less one.
            change = np.where(count[size:] > 0, count[: capacity - size] - count[size:], np.iinfo(np.int64).max)
            best = size + int(change.argmin())
            if count[best]:
                room = best
        if room == capacity:
            window, used = used, used + 1
        else:
            window = open_by_room[room].pop()
            count[room] -= 1
        windows[i], offsets[i] = window, capacity - room
        if room > size:
            open_by_room[room - size].append(window)
            count[room - size] += 1
    return windows, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id``, the window that each row is packed into, and ``offset``, its place there.

    The rows of a window lie in it without gaps, from offset 0. Rows without a length, or whose
    length is not from 1 to ``capacity``, are in no window: both columns are NULL. Columns with
    the new names are replaced. Rows are dealt evenly into groups of about ``GROUP``, whatever they hold,
    and each group is packed on its own; only lengths are sent there.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    numbered = checkpointed(pieces.select(*kept, F.monotonically_increasing_id().alias("__row")))
    fits = numbered.where(F.col(length).between(1, capacity)).select("__row", F.col(length).cast("long").alias("size"))
    groups = max(1, -(-fits.count() // GROUP))
    # The id holds the partition above bit 33 and the place within it below.
    group = F.pmod(F.shiftright("__row", 33) + F.col("__row").bitwiseAND((1 << 33) - 1), F.lit(groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__row")
        windows, offsets = sum_of_squares(rows["size"].to_numpy(), capacity)
        return pd.DataFrame({"__row": rows["__row"], "sequence_id": windows * groups + int(rows["group"].iloc[0]), "offset": offsets})

    packed = fits.withColumn("group", group).groupBy("group").applyInPandas(pack, "__row long, sequence_id long, offset long")
    return numbered.join(packed, "__row", "left").drop("__row")
