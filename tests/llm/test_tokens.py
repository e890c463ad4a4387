"""Token counts, ids and token files against the tokenizers library, on made-up odd texts."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edstar.llm import token_files, tokens
from edstar.llm.fragments import FragmentEncoder

PARTS = ["a", "Z", "th", "é", "É", "ß", "×", "İ", " ", "  ", "\n", " ", "'", "'s", "'RE", "don't", "1", "23", "٣", "?!",
         "|", "<|", "|>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "中文", "é", "Σ", "\x00", "\x85", "🙂",
         "aaaa", "aaaaaaa", "ing", "_", "K", "½"]


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)] + ["a" * 5000, "é " * 3000, "", None]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    texts = odd_texts(5000)
    library = Tokenizer.from_file(path(name))
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = []
    for run in FragmentEncoder(path(name)).encode(pa.array(texts), run_bytes=4096):
        ids, starts = run.all_ids()
        got += [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert run.counts().tolist() == [len(x) for x in got[run.first:run.last]]
    assert got == want


def test_counts_and_decoded_texts(spark):
    rows = list(enumerate(odd_texts(200)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, N_Tokens string")
    counts = {r.doc_id: r for r in tokens.with_limit_flag(tokens.count_tokens(df, path("byte_bpe_50k.json"))).collect()}
    coded = {r.doc_id: r for r in tokens.encode_decode(df, path("word_bpe_49k.json")).collect()}
    byte, word = (Tokenizer.from_file(path(n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    for i, text in rows:
        n = len(byte.encode(text or "", add_special_tokens=False).ids)
        assert (counts[i].n_bytes, counts[i].n_tokens, counts[i].over_limit) == (len((text or "").encode()), n, n > 512)
        ids = word.encode(text or "", add_special_tokens=False).ids
        assert (coded[i].ids, coded[i].decoded) == (ids, word.decode(ids, skip_special_tokens=False))
    assert tokens.count_tokens(df.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_token_files_round_trip(spark, monkeypatch):
    rows = [(3 * i, t) for i, t in enumerate(odd_texts(300))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    back = token_files.read_token_files(token_files.write_token_files(df, path("word_bpe_49k.json")))
    got = {r.doc_id: r for r in back.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(back).collect()}
    library, start = Tokenizer.from_file(path("word_bpe_49k.json")), 0
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[key].start == start and bytes(got[key].ids) == ids.tobytes()
        assert sums[key] == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(df.limit(0), path("word_bpe_49k.json"))).count() == 0


def test_documents_may_span_chunks(tmp_path):
    from pyarrow import fs

    rng, sizes = np.random.default_rng(0), np.array([0, 5, 40, 1, 0, 17])
    ids = rng.integers(0, 2 ** 32, sizes.sum(), dtype=np.uint32)
    writer = token_files.PlaneWriter(fs.LocalFileSystem().open_output_stream(str(tmp_path / "x")), chunk_ids=8)
    writer.add(np.arange(6), sizes, ids)
    assert writer.close() == (6, 63)
    parts = list(token_files.read_planes(fs.LocalFileSystem().open_input_file(str(tmp_path / "x"))))
    assert np.concatenate([p[1] for p in parts]).tolist() == sizes.tolist()
    assert np.concatenate([p[2] for p in parts]).tolist() == ids.tolist()


def test_encoding_holds_little_beside_a_large_batch():
    # Made-up words; a batch of about 12 MB.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(5000)]
    texts = pa.array([" ".join(rng.choices(words, k=300)) for _ in range(6000)])
    coder = FragmentEncoder(path("word_bpe_49k.json"))
    tracemalloc.start()
    rows = sum(last - first for first, last, _ in tokens.coded_runs(texts, coder))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(texts) and peak < 32 << 20
