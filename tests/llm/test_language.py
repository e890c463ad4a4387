"""Languages of texts that no model has seen, and texts without any. Short texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edstar.llm import language
from edstar.llm.quality import held_out


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = language.learn(docs.where(~held_out("doc_id")))
    rows = (language.identify(docs.where("text is not null and lang is not null").where(held_out("doc_id")), model)
            .select("lang", "lang_pred", "score").collect())
    assert len(rows) > 250 and np.mean([r.lang == r.lang_pred for r in rows]) >= 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_or_far_from_all(spark):
    known = [("de", "der hund und die katze schlafen nicht"), ("en", "the dog and the cat do not sleep"), (None, "zzz"),
             ("fr", None), ("en", "the dog and the cat do not sleep")]
    model = language.learn(spark.createDataFrame([(i, t, x) for i, (x, t) in enumerate(known)],
                                                 "doc_id bigint, text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = [None, "", " 12 ½ 🙂\n", "THE CAT", "die Katze", "die Katze", "ש", "the dog " * 300_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, SCORE string")
    found = {r.doc_id: r.lang_pred for r in language.identify(df, model).collect()}
    assert [found[i] for i in range(8)][:6] == ["und", "und", "und", "en", "de", "de"]
    assert found[6] in ("de", "en") and found[7] == "en"
    near = {r.doc_id: r.lang_pred for r in language.identify(df, model, max_distance=0.9).collect()}
    assert near[6] == "und" and near[7] == "en"
    assert language.identify(df.limit(0), model).count() == 0
    empty = language.learn(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r.lang_pred for r in language.identify(df, empty).collect()} == {"und"}


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "Où est-il né ? ÉTÉ, " * 50
    whole = [c for _, _, c in language.gram_counts(pa.array([text, None, "é"]))]
    monkeypatch.setattr(language, "RUN_BYTES", 7)
    parts = [c for _, _, c in language.gram_counts(pa.array([text, None, "é"]))]
    assert np.array_equal(np.vstack(whole), np.vstack(parts))
