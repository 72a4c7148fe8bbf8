"""Packed pieces put together again must equal the tokenised documents."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fleetlife.llm.packing import pack_documents
from fleetlife.llm.tokens import WordEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", "  \n", "It's Ångström's “Été”, a b 1234!?\tx\r\ny", "ΑΣ ΟΔΟΣ 漢字 <|endoftext|> <|x|>",
         "word " * 9000, "Some Words repeat, some words Don't. " * 40, "x" * 3000]


def test_encoder_equals_tokenizer():
    for path in (WORDS, BYTES):
        plain = Tokenizer.from_file(path)
        got = WordEncoder(path).encode([t if t is None else t.encode() for t in TEXTS])
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == want


def test_round_trip(spark):
    texts = TEXTS + [f"document {i} " * (i % 97) for i in range(600)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, offset string").coalesce(2),
                         WORDS, end_id=1, step_tokens=8192).collect()
    plain, docs, sequences, steps = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        steps[r.step_id][r.sequence_id] = r.sequence_length
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(docs[i], key=lambda r: r.start)
        copies = 2 if i == 7 else 1
        assert sum(r.length for r in parts) == copies * len(want)
        for r in parts:
            assert np.frombuffer(r.ids, "<u4").tolist() == want[r.start:r.start + r.length]
            assert r.doc_tokens == len(want)
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        size = sum(r.length for r in parts)
        assert [r.offset for r in parts] == [sum(p.length for p in parts[:k]) for k in range(len(parts))]
        assert size == parts[0].sequence_length <= 2048 and size & (size - 1) == 0
    assert sum(s[0].sequence_length < 256 for s in sequences.values()) <= 16
    assert all(len(set(s.values())) == 1 and sum(s.values()) <= 8192 for s in steps.values())


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), WORDS, 1).count() == 0
