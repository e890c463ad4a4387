"""Aligned tokens of two tokenizers against a plain version that walks both token lists. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edstar.llm import alignment
from edstar.llm.fragments import byte_characters

PARTS = ["a", "th", "é", "É", "ß", " ", "  ", "   ", "\n", " \n", " ", "'s", "don't", "23", "?!", "<|endoftext|>", "<s>",
         "中文", "Σ", "\x00", "\x85", " ", "　", "\x1c", "🙂", "ing", "the", " of", " and", "\t", " théâtre"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def groups_of(text: str, byte: Tokenizer, piece: SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    codes = {c: b for b, c in byte_characters().items()}
    a, b = byte.encode(" " + text, add_special_tokens=False).ids, piece.encode(text)
    spelled = [[bytes(codes[c] for c in byte.id_to_token(i)) for i in a],
               [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i)
                else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]]
    if not text or any(b"".join(side) != (" " + text).encode() for side in spelled):
        return []
    groups, left, right = [([], [])], list(zip(a, spelled[0])), list(zip(b, spelled[1]))
    ahead = 0
    while left or right:
        side, other = (0, left) if ahead <= 0 and left else (1, right)
        token, data = other.pop(0)
        groups[-1][side].append(token)
        ahead += len(data) if side == 0 else -len(data)
        if ahead == 0 and (left or right):
            groups.append(([], []))
    return groups


def test_groups_links_and_counts_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS", 500)
    monkeypatch.setattr(alignment, "WIDE", 6)
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(600)]
    texts += [None, "", " ", "▁", "a ▁b c", "a" * 5000, "é " * 3000, "the same", "the same"]
    byte, piece = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    byte.encode_special_tokens = True
    want = [groups_of(t or "", byte, piece) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in want]
    counts = Counter(pair for found in links for pair in set(found))
    top: dict[int, int] = {}
    for (x, _), n in counts.items():
        top[x] = max(top.get(x, 0), n)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, N_Links string")
    aligned, compact = (alignment.align(df.repartition(3), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), compact=c)
                        for c in (False, True))
    got = {r.doc_id: r for r in aligned.collect()}
    digests = {r.doc_id: (r.n_groups, r.groups_sha256) for r in alignment.with_group_digest(compact).collect()}
    for i, (groups, found) in enumerate(zip(want, links)):
        r = got[i]
        assert [(g.a, g.b) for g in r.groups] == groups, texts[i]
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (r.n_links, r.count_sum) == (len(found), sum(counts[p] for p in found))
        assert r.n_best == sum(counts[p] == top[p[0]] for p in found)
        joined = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert digests[i] == (len(groups), hashlib.sha256(joined.encode()).hexdigest() if groups else "")
    assert alignment.align(df.limit(0), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0
