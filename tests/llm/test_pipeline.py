from __future__ import annotations

import os

import pytest

import corpus_pipeline
from shelfcast.llm.common import noting_tables, remove_noted, stored
from tests.llm import made

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no word tokenizer")
def test_from_documents_to_sequences(spark, scratch):
    key = "0123456789abcdef" * 2 + "01234567"  # made up
    rows = [(i, t, s, "en", len(t or "")) for s in ("a", "b") for i, t in made.texts() if i]
    rows = [(i + 100 * (s == "b"), t, s, lang, n) for i, t, s, lang, n in rows]
    rows.append((300, made.prose(77, 90) + f' token = "{key}"', "a", "en", 0))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint")
    docs.write.parquet(scratch + "/documents.parquet")
    kept = docs
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = stored(step(spark, kept, scratch), "test")
        assert kept.dtypes == docs.dtypes
        if name == "near duplicates":
            assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 16, 17, 300]
        if name == "secrets":
            text = kept.filter("doc_id = 300").first()["text"]
            assert key not in text and text.endswith('token = "[secret]"')
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in placed} <= {1, 4, 5, 16, 17, 300} and placed


def test_only_noted_tables_are_removed(spark):
    paths: list[str] = []
    mine = stored(spark.range(3), "kept")
    with noting_tables(paths):
        stored(spark.range(3), "noted")
    (path,) = paths
    assert os.path.isdir(path)
    remove_noted(spark, paths)
    assert not os.path.exists(path) and not paths and mine.count() == 3


def test_stages_can_be_combined(spark):
    """Two stages in a row without storing, while another result waits to be stored."""
    docs = made.documents(spark).filter("doc_id IS NOT NULL")
    waiting = corpus_pipeline.one_per_group(spark, docs, "")
    good = corpus_pipeline.good_documents(spark, corpus_pipeline.one_per_group(spark, docs, ""), "")
    again = corpus_pipeline.one_per_group(spark, good, "")
    assert again.count() == good.count() > 0 and waiting.count() > good.count()


def test_tables_go_once_their_result_is_stored(spark):
    docs = stored(made.documents(spark), "test")
    kept = stored(corpus_pipeline.one_per_group(spark, docs, ""), "test")
    tables = list(corpus_pipeline._left.get()[-1][1])
    assert tables and all(os.path.isdir(t) for t in tables)
    corpus_pipeline.good_documents(spark, kept, "")
    assert not any(os.path.exists(t) for t in tables) and kept.count() > 0
