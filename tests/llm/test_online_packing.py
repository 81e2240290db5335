"""Every token of every document lies once in a sequence, and no sequence needs padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pricewise.llm import online_packing
from pricewise.llm.online_packing import Windows, pack_online
from tests.llm.conftest import ODD

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_documents_come_back_whole(documents, odd, monkeypatch):
    monkeypatch.setattr(online_packing, "MERGED_TOGETHER", 2)  # several rounds of merging
    rows = pack_online(odd.repartition(5), TOKENIZER, capacity=64, windows=3, with_ids=True).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        own[r["doc_id"]].append((r["start"], r["length"], r["ids"], r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = False
    for doc, text in enumerate(ODD, 1):
        ids = np.frombuffer(b"".join(p[2] for p in sorted(own[doc])), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p[3] for p in own[doc]} == {len(ids)}
    lengths = []
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        lengths.append(at)
    assert all(n == 64 or n & (n - 1) == 0 for n in lengths) and sum(n < 64 for n in lengths) <= 6
    assert pack_online(odd.filter("false"), TOKENIZER).count() == 0


def test_open_sequences_stay_within_their_number():
    r, windows = random.Random(1), Windows(100, 4)
    for i in range(500):
        n = r.randint(1, 230)
        for full in windows.add(i, 0, bytes(4 * n), n):
            assert sum(len(p[2]) for p in full) == 400
        assert len(windows.open) <= 4


def test_pieces_go_where_least_room_is_left():
    windows = Windows(100, 3)
    for i, n in enumerate((70, 60, 50)):
        assert not list(windows.add(i, 0, bytes(4 * n), n))
    assert not list(windows.add(3, 0, bytes(4 * 35), 35))
    assert [w.room for w in windows.open] == [30, 5, 50]
    # 60 tokens fit nowhere: five of them complete the fullest sequence, the others open a new one.
    assert [[p[0] for p in full] for full in windows.add(4, 0, bytes(240), 60)] == [[1, 3, 4]]
    assert [w.room for w in windows.open] == [30, 50, 45]
