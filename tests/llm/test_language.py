import os

import numpy as np
import pytest

from blotter.llm import language
from tests.llm.rows import frame, no_documents, odd_documents, prose


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.documents_language(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()


def test_chances_of_every_context_add_up_to_one(spark, sf001):
    model = language.fit(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    chances = np.exp2(-model.bits.reshape(-1, int(model.symbol.max()) + 1, len(model.languages)).astype(float)).sum(axis=1)
    assert chances == pytest.approx(1, abs=1e-4)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = language.identify(docs, language.fit(docs)).collect()
    assert len(got) == 10
    assert {r.lang_pred for r in got if r.doc_id in (1, 2, 3)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got)
    untaught = language.identify(docs, language.fit(no_documents(spark))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
    kept = language.with_language(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 4, 5, 6, 7]


def test_texts_stay_when_no_language_is_known(spark):
    docs = frame(spark, [(1, prose(1)), (2, prose(2)), (3, "12 34"), (4, None), (None, prose(3))])
    assert sorted((r.doc_id or 0, r.lang) for r in language.with_language(docs).collect()) == [(0, None), (1, None), (2, None)]


def test_null_and_wrong_languages_are_replaced(spark):
    rows = [(k, prose(k) if k % 2 else prose(k).upper(), "low" if k % 2 else "high", "a") for k in range(60)]
    # Nothing is learned from 106, which is held out.
    wrong = [(101, prose(101), None, "a"), (106, prose(102).upper(), "low", "a"), (None, prose(103), "high", "a")]
    got = {r.doc_id: r.lang for r in language.with_language(frame(spark, rows + wrong)).collect()}
    assert got == {**{k: lang for k, _, lang, _ in rows}, 101: "low", 106: "high", None: "low"}
