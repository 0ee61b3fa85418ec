"""Language and toxicity models: accuracy on documents that they did not learn from."""

from pyspark.sql import functions as F

from hearth.llm import language, queries, toxicity
from tests.llm.helpers import documents, with_clashes


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = queries.predicted_languages(spark, sf01).join(docs, "doc_id").filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    texts = ["hello there my friend", "bonjour mon cher ami", None, "", "12 %$ 34", "a", "Mon ami " * 30_000]
    langs = ["en", "fr", "fr", None, "en", None, None]
    df = with_clashes(documents(spark, texts, lang=langs))
    found = {r.doc_id: r for r in language.identify(df).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["en", "fr", "und", "und", "und", "fr"]
    assert found[2].score == 0
    assert {r.lang_pred for r in language.identify(df, F.lit(False)).collect()} == {"und"}
    assert language.identify(df.limit(0)).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, data).join(labels, "doc_id").filter("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(s < 0.5 for s in clean) >= 0.99 * len(clean)
    better = sum((t > c) + (t == c) / 2 for t in toxic for c in clean)
    assert better >= 0.95 * len(toxic) * len(clean)


def test_scores_of_odd_texts(spark):
    texts = [f"{'nasty' if i % 3 == 0 else 'kind'} word {i}" for i in range(120)] + [None, "", "nasty " * 50_000]
    df = with_clashes(documents(spark, texts))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score(df, labels).collect()}
    assert len(found) == len(texts) and found[120] == found[121] < 0.5 < found[122]
    assert found[0] > 0.5 > found[1]
    assert {r.score for r in toxicity.score(df, labels.limit(0)).collect()} == {0.5}
    assert toxicity.score(df.limit(0), labels).count() == 0
