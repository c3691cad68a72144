import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.json_tokenizer import tokenizer
from tessera.llm.packing import pack, packing_patterns


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, rng = Tokenizer.from_file(path), random.Random(8)
    plain.encode_special_tokens = True
    texts = ["".join(rng.choices("aAB  \n\t\x1c\x85 'sé́世🎉x1.Σİ,$ ", k=rng.randint(0, 50))) for _ in range(4000)]
    texts += [None, "", "it's <|endoftext|> here", "word " * 30_000]
    ids, bounds = tokenizer(path).encode(pa.array(texts), 7)
    for text, found in zip(texts, np.split(ids, bounds[1:-1])):
        assert found.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [7]


def test_patterns_place_everything():
    histogram = {10: 3, 7: 5, 5: 1, 3: 9, 1: 40}
    patterns = packing_patterns(histogram, 10)
    placed = defaultdict(int)
    for p in patterns:
        assert p.filled <= 10
        for length, repeats in p.parts:
            placed[length] += repeats * p.count
    assert placed == histogram and packing_patterns({}, 10) == []


def check_pieces(pieces, lengths, capacity):
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        docs[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, n in lengths.items():
        at = 0
        for start, length, tokens in sorted(docs.pop(doc, [])):
            assert start == at and tokens == n
            at += length
        assert at == n
    assert not docs
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_pieces_cover_documents_and_fill_sequences(spark):
    rng = random.Random(3)
    lengths = {i: rng.choice([0, 1, 9, 40, 64, 65, rng.randint(1, 700)]) for i in range(800)} | {900: 50_000}
    ids = {i: np.arange(n, dtype="<u4") + i for i, n in lengths.items()}
    docs = spark.createDataFrame([(i, bytearray(x.tobytes()), "x") for i, x in ids.items()] + [(901, None, "x")],
                                 "doc_id long, ids binary, start string")
    pieces = pack(docs, 64).collect()
    sequences = check_pieces(pieces, lengths, 64)
    assert sum(lengths.values()) / (64 * sequences) > 0.98
    assert all(r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) for r in pieces)
    assert pack(docs.limit(0), 64).count() == 0


def test_documents(spark, sf001):
    pieces = jobs.pack_documents(spark, sf001).collect()
    lengths = {r.doc_id: r.doc_tokens for r in pieces}
    assert len(lengths) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert sum(lengths.values()) / (2048 * check_pieces(pieces, lengths, 2048)) > 0.98
