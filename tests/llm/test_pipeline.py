from uuid import uuid4

import pytest

import corpus_pipeline
from tests.llm.helpers import documents, with_clashes

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls look on from an old oak tree number"


def test_stages_keep_clean_documents_and_columns(spark):
    texts = [f"{PROSE} {i} {'abcdefgh'[i % 8] * 4} {i * i}" for i in range(20)] + ["one copy of a text"] * 4 + ["12 34", None, ""]
    docs = with_clashes(documents(spark, texts, source=["a", "b", None] * 9))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(24))
    single = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs), "")
    assert len([r for r in single.collect() if r.text == "one copy of a text"]) == 1
    assert single.count() == single.select("doc_id").distinct().count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0


def test_documents_without_any_known_language_stay(spark):
    docs = documents(spark, ["some clean text", "ein Text", "12 34", None, ""], lang=[None] * 5)
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [0, 1]


def test_whole_run(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0 and packed.agg({"length": "max"}).first()[0] <= 4096


def test_a_named_run_goes_on_after_its_last_finished_stage(spark, sf001, monkeypatch):
    name, done = f"test-{uuid4().hex}", []

    def stage(label, stops=False):
        def keep_even(spark, docs, folder):
            if stops:
                raise RuntimeError("stopped")
            done.append(label)
            return docs.filter("doc_id % 2 = 0")

        return label, keep_even

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", stops=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf001, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second")])
    resumed = corpus_pipeline.run(spark, sf001, name)
    assert done == ["first", "second"]
    assert resumed.count() == corpus_pipeline.run(spark, sf001).count() > 0
    assert done == ["first", "second"] * 2
