"""Language profiles: held-out accuracy, odd texts and independence of how rows are dealt."""

import numpy as np
import pytest

from farebox.llm import language_id


@pytest.fixture(scope="module")
def judged(spark, sf001):
    return language_id.document_languages(spark, sf001).toPandas().merge(spark.read.parquet(f"{sf001}/documents.parquet").toPandas(), on="doc_id")


def test_held_out_documents_get_their_language(judged):
    unseen = judged[judged["held_out"]]
    assert len(unseen) > 200
    assert (unseen["lang_pred"] == unseen["lang"]).mean() > 0.98
    assert judged["score"].between(0, 1).all()


def test_odd_texts_and_columns(spark):
    # made up for the test; "text" rows without a language or a text teach nothing
    known = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None), ("", "xx")]
    learned = language_id.language_profiles(spark.createDataFrame(known, "text string, lang string"))
    assert set(learned) == {"en", "de", "xx"}
    texts = [None, "", "12 - 34!", "THE DOG", "und die", "the " * 300_000, "x" * 1_100_000, "ß", "语言"]
    rows = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "id int, text string, lang string, score int")
    found = {r["id"]: r for r in language_id.identify_languages(rows, learned).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["und", "und", "und", "en", "de", "en"]
    assert [found[i]["score"] for i in range(3)] == [0, 0, 0]
    assert all(r["lang"] == "kept" and 0 <= r["score"] <= 1 for r in found.values())
    nothing = language_id.identify_languages(rows, {})
    assert {(r["lang_pred"], r["score"]) for r in nothing.collect()} == {("und", 0.0)}
    assert language_id.language_profiles(rows.limit(0)) == {}


def test_profiles_add_up_over_pieces_and_bind_order(monkeypatch):
    text = "A long text, and añother: Übung macht den Meister. " * 20
    whole = language_id.profiles([text, "", "abc"])
    monkeypatch.setattr(language_id, "PIECE", 7)
    monkeypatch.setattr(language_id, "TRIPLES", 3)
    assert np.array_equal(language_id.profiles([text, "", "abc"]), whole)
    assert not whole[1].any()
    the, eth = language_id._unit(language_id.profiles(["the", "eth"]))
    assert abs(the @ eth) < 0.2


def test_learning_does_not_depend_on_how_rows_are_dealt(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    one, many = (language_id.language_profiles(docs.repartition(n)) for n in (1, 7))
    assert one.keys() == many.keys() and all(np.array_equal(one[k], many[k]) for k in one)
