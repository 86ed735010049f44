"""Packing into windows: tokens against the library, and packings without gaps or overlaps. All texts are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyframe.llm import packing
from tallyframe.llm.queries import tokenizer_path

PATH = tokenizer_path("word_bpe_49k.json")
ODD = [
    "", None, " \n\t ", "Don't  STOP", "a" * 3000, "naïve 中文 ²½ 🎉<|endoftext|>x <|ENDOFTEXT|>", "one\x1ctwo\x1f three", "é ́x y z\x85q",
    "ΣΑΣ İI ŞAŞ", "same text", "same text", "long words " * 4000, "x\x00y ﻿ z",
    "Well, it's the end... of- -all! c++ 3.5% 'tis we'll, WE'LL. a,b <b>,, ??? é, É! \U000323b0, x\u0301.",
]


def frame(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, piece int").repartition(3)


def test_pieces_hold_the_tokens_of_the_library(spark):
    library = Tokenizer.from_file(PATH)
    pieces = defaultdict(list)
    for r in packing.cut_documents(frame(spark, ODD), PATH, 1, capacity=100).collect():
        pieces[r.doc_id].append(r)
    assert len(pieces) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        rows = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows))) and [r.start for r in rows] == list(range(0, len(ids), 100))
        assert np.frombuffer(b"".join(map(bytes, (r.tokens for r in rows))), "<u4").tolist() == ids
        assert [r.length for r in rows] == [len(r.tokens) // 4 for r in rows] and max(r.length for r in rows) <= 100


def test_a_run_is_encoded_once_in_any_case_and_between_any_marks(monkeypatch):
    encoder, learned = packing.WordEncoder(PATH), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda new: (learned.extend(new), learn(new)))
    first, _ = encoder.encode(pa.array(["Well, all's well... and"]))
    assert sorted(learned) == [b",", b"...", b"all's", b"and", b"well"]
    learned.clear()
    ids, bounds = encoder.encode(pa.array(["WELL,well...AND", None, " and"]))
    assert not learned and bounds.tolist() == [0, 5, 5, 6]
    assert ids.tolist() == encoder.library.encode("WELL,well...AND and", add_special_tokens=False).ids and len(first) > 5


def test_letters_that_turn_into_symbols_stay_with_the_marks_behind_them():
    encoder = packing.WordEncoder(PATH)
    for text in ("İ", "İ;;", "İ", "é", "é;;", "=\u0338", "x=\u0338"):
        assert encoder.encode(pa.array([text]))[0].tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def check_windows(places, capacity):
    """No window has a gap, an overlap or more than its capacity."""
    windows = defaultdict(list)
    for window, offset, length in places:
        windows[window].append((offset, length))
    for rows in windows.values():
        end = 0
        for offset, length in sorted(rows):
            assert offset == end
            end += length
        assert end <= capacity
    return len(windows)


def test_sum_of_squares_packs_close_to_the_least_number_of_windows():
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    windows, offsets = packing.sum_of_squares(lengths, 100)
    used = check_windows(zip(windows.tolist(), offsets.tolist(), lengths.tolist(), strict=True), 100)
    assert used == windows.max() + 1 <= 1.01 * lengths.sum() / 100 + 1
    for odd in ([], [100], [1], [100, 100], [50, 50, 50]):
        windows, _ = packing.sum_of_squares(np.array(odd, np.int64), 100)
        assert len(set(windows.tolist())) == -(-sum(odd) // 100)


def test_groups_share_no_window(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    lengths = [int(x) for x in np.random.default_rng(2).integers(1, 60, 1000)] + [None, 0, 101, 100]
    rows = spark.createDataFrame([(i, n, "clash") for i, n in enumerate(lengths)], "id long, length int, offset string").repartition(7)
    packed = packing.pack_pieces(rows, 100).collect()
    assert sorted(r.id for r in packed) == list(range(len(lengths)))
    assert all((r.sequence_id is None) == (r.offset is None) == (r.length not in range(1, 101)) for r in packed)
    used = check_windows([(r.sequence_id, r.offset, r.length) for r in packed if r.length in range(1, 101)], 100)
    assert used <= 1.1 * sum(n for n in lengths[:1000]) / 100 + 2


def test_empty_table(spark):
    pieces = packing.cut_documents(frame(spark, ["x"]).where("doc_id < 0"), PATH, 1)
    assert packing.pack_pieces(pieces).collect() == []
