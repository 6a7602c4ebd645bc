"""Operators that return the documents' own columns keep those named like their helpers."""

from __future__ import annotations

from vitrina.llm import decontamination, language, secret_scan, simhash

NAMES = ["kept_key", "found_key", "copies", "highest", "sampled_lang", "_long", "_known", "_spans", "others", "_row_key", "found"]
QUESTION = "How many silver coins did the old miller hide under the third stone of the bridge before winter?"


def test_columns_stay_as_they_are(spark):
    texts = ["The garden gate was painted green and the dog slept beside it all day.", QUESTION, QUESTION, "my password = made-up-for-this-test", None]
    rows = [(i, t, "en", *(f"{n}{i}" for n in NAMES)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *NAMES])
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    same = lambda found, ids: sorted(tuple(r) for r in found.select("doc_id", *NAMES).collect()) == [(i, *(f"{n}{i}" for n in NAMES)) for i in ids]
    assert same(simhash.keep_one_of_each(docs), [0, 1, 3, 4])
    assert same(decontamination.drop_contaminated(docs, benchmark), [0, 3, 4])
    clean = secret_scan.redact_secrets(docs)
    assert same(clean, range(5)) and clean.columns == docs.columns
    assert clean.where("doc_id = 3").first()["text"] == "my <secret>"
    network = language.learn_languages(docs)
    assert language.predict_languages(docs, network).count() == 5


def test_signs_that_are_not_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "la casa es grande", "es"), (2, "the house is big", "en"), (3, "½ ² 7", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(docs, language.learn_languages(docs)).collect()}
    assert found[3] == "und" and found[1] != "und"
