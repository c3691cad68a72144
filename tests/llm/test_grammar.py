import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.grammar import compress, read_token_files, write_token_files
from tessera.session import new_run_dir


def test_round_trip_and_random_access():
    rng = np.random.default_rng(4)
    phrases = [rng.integers(0, 300, rng.integers(1, 30)) for _ in range(40)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 40, 5_000)] + [np.full(501, 7)]).astype(np.uint32)
    grammar = compress(ids)
    assert len(grammar.body) < len(ids) / 4 and grammar.lengths.max() > 2
    assert np.array_equal(grammar.decode(), ids)
    for start, end in [(0, 0), (0, 1), (17, 400), (len(ids) - 3, len(ids)), *rng.integers(0, len(ids), (50, 2))]:
        assert np.array_equal(grammar.decode(start, max(start, end)), ids[start:max(start, end)])
    for few in ([], [5], [5, 5, 5]):
        assert compress(np.array(few, np.uint32)).decode().tolist() == few


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 5_000, 700)
    ids = np.concatenate([np.append(passage, rng.integers(0, 5_000, 40)) for _ in range(60)]).astype(np.uint32)
    grammar = compress(ids)
    assert np.array_equal(grammar.decode(), ids) and grammar.lengths.max() == 700
    assert np.unique(grammar.body[:-1].astype(np.int64) << 32 | grammar.body[1:], return_counts=True)[1].max() < 16


def test_documents(spark, sf001):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got, start = {r.doc_id: r for r in jobs.write_and_read_token_files(spark, sf001).collect()}, 0
    for doc in sorted(texts):
        ids = np.array(plain.encode(texts[doc] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(texts)


def test_small_shards_and_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [(4, "b"), (None, "first"), (2, None), (3, ""), (4, "a"), (1, "long text " * 40_000), (4, "b")]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, start int")
    for rows in (docs, docs.limit(0)):
        folder = new_run_dir(spark, "test_tokens")
        write_token_files(rows, folder, path, end_id=2, shard_tokens=5)
        got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
        assert [r.doc_id for r in got] == ([None, 1, 2, 3, 4, 4, 4] if rows is docs else [])
        ends = np.cumsum([len(r.ids) // 4 for r in got])
        assert [r.start for r in got] == [0, *ends.tolist()][:len(got)]
    assert got == []
