"""Arrow plumbing shared by the operators that process text in NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; a longer single text forms a block of its own.
BLOCK_BYTES = 1_000_000
#: Texts in a block at most.
BLOCK_ROWS = 50_000


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 offsets between them; NULL counts as empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_binary(column.type) else column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def text_blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text each, so that working memory stays bounded."""
    _, starts = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, first + BLOCK_ROWS)
        yield batch.slice(first, last - first)
        first = last


def add_from_text(
    df: DataFrame, text: str, new: dict[str, T.DataType], make: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with columns that ``make`` computes from the text column, block by block.

    Python gets the text alone; the other columns stay in Spark, so that wide rows take no
    more memory there. A column of ``df`` whose name is among the new ones is replaced.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for block in text_blocks(pa.RecordBatch.from_arrays([column], ["text"]), 0):
                yield pa.StructArray.from_arrays(make(block.column(0)), names=list(new))

    made = F.arrow_udf(run, T.StructType([T.StructField(c, t) for c, t in new.items()]))
    # Spark may repeat a deterministic function for a filter on its result.
    rows = df.select(*[df[c] for c in df.columns if c not in new], made.asNondeterministic()(df[text]).alias("__made__"))
    return rows.select(*[rows[c] for c in rows.columns[:-1]], "__made__.*")


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices that gather the runs ``starts[i] : starts[i] + lengths[i]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values cut out of one buffer at the n + 1 offsets."""
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )
