"""Rows for the corpus operators' tests; all texts here are made up."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A documents table of ``texts``, numbered from 0; ``columns`` hold a value per text."""
    n = len(texts)
    ids = columns.get("doc_id", range(n))
    langs, sources = columns.get("lang", ["en"] * n), columns.get("source", ["web"] * n)
    return spark.createDataFrame(
        [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in zip(ids, texts, langs, sources)], DOCUMENTS
    )


def with_clashes(df):
    """``df`` with extra columns named like the operators' own."""
    from pyspark.sql import functions as F

    names = ("digest", "row", "kept", "size", "name", "key", "print", "mask", "value", "count", "ids", "piece", "score")
    return df.select("*", *(F.lit(None).cast("string").alias(n) for n in names if n not in df.columns))
