import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import jobs
from tessera.llm.byte_bpe import PATTERN, decode_ids, encode_texts, merges


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(path):
    ranks = {token: rank for rank, token in merges(path).tokens.items()}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_same_ids_as_one_text_at_a_time(path, plain):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabn  \n\t'sé世🎉x1.", k=rng.randint(0, 50))) for _ in range(4000)]
    texts += ["a" * 3001, "ab" * 2000, " " * 999, "<|endoftext|>", "can't  stop\r\n"]
    assert [x.tolist() for x in merges(path).encode(texts)] == [plain(t) for t in texts]


def test_documents_round_trip(spark, sf001, plain):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    for r in jobs.encode_and_decode(spark, sf001).collect():
        text, ids = texts[r.doc_id] or "", plain(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_texts_and_clashing_columns(spark, path):
    texts = [None, "", "same", "same", "é " * 100_000]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded string")
    got = {r.doc_id: r for r in decode_ids(encode_texts(docs, path), path).collect()}
    assert [bytes(got[i].decoded).decode() for i in range(5)] == [t or "" for t in texts]
    assert got[0].ids == got[1].ids == b"" and got[2].ids == got[3].ids
    assert decode_ids(encode_texts(docs.limit(0), path), path).count() == 0
