from __future__ import annotations

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.llm import packing
from shelfcast.llm.tokens import WordTokenizer
from tests.llm import made

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")


@needs_tokenizer
def test_words_give_the_ids_of_whole_texts():
    whole, by_word = Tokenizer.from_file(TOKENIZER), WordTokenizer(TOKENIZER)
    odd = ["Don't WE'LL 's", "É́ ẞ ß.ÿ Ÿ", "<|endoftext|>a 12.5%%", "İ ΣΑΣ naïve- foo_bar ... !!", "a\x1cb\u2003c\xa0d"]
    for text in odd + [t or "" for _, t in made.texts()]:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert by_word.encode(text) == ids


@needs_tokenizer
def test_every_token_has_one_place(spark):
    found = packing.pack_documents(made.documents(spark), TOKENIZER, length=256).collect()
    tokenizer, whole = Tokenizer.from_file(TOKENIZER), {}
    for r in found:
        ids = np.array(tokenizer.encode(r.doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert r.start == 256 * r.piece and r.length == min(256, len(ids) - r.start)
        whole.setdefault(r.doc.row, []).append(r.length)
    assert len(whole) == len(made.texts())
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 256) + 1
    assert packing.pack_documents(made.empty(spark), TOKENIZER, length=256).count() == 0


def test_rounds_merge_what_tasks_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "PER_TASK", 50)
    sizes = [1 + (i * 37) % 90 for i in range(1000)]
    items = spark.createDataFrame(list(enumerate(sizes)), "item bigint, size bigint")
    placed = packing.pack(items, 100).collect()
    assert sorted(r["item"] for r in placed) == list(range(1000))
    fills = {}
    for r in placed:
        fills.setdefault(r["sequence"], set()).update(range(r["offset"], r["offset"] + sizes[r["item"]]))
    assert sum(map(len, fills.values())) == sum(sizes)
    assert all(f == set(range(len(f))) and len(f) <= 100 for f in fills.values())
    assert len(fills) < 1.08 * sum(sizes) / 100
