"""Languages with few documents are learnt too."""

from __future__ import annotations

from vitrina.llm import language


def test_rare_languages_are_learnt(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 1)
    rows = [(i, f"the common text {i}", "en") for i in range(3000)] + [(None, f"rara {lang}", lang) for lang in ("ca", "eu", "gl")]
    network = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_docs=100)
    assert network.languages == ["ca", "en", "eu", "gl"]
