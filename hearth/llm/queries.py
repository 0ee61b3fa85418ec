"""The corpus jobs as queries over a data folder's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import contamination, exact, language, licenses, lines, mixing, neighbours, packing, passages, simhash, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    groups = exact.duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words of it that the mix of sources takes."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as its letters tell it; a third of the documents is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = _table(spark, data_dir, "documents")
    return lines.without_recurring(docs).select("doc_id", "text", (F.col("n_chars") - F.length("text")).alias("chars_dropped"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = toxicity.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Notices whose exact places are counted on their own.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license notices: counts and places of the short exact ones, and all labels."""
    counted = [i for i, n in enumerate(licenses.NOTICES) if n.phrase in COUNTED]
    exact_places = F.filter("places", lambda p: p.notice.isin(counted) & (p.edits == 0))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    return licenses.scan(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_places).cast("long").alias("n_base"),
        F.array_min(F.transform(exact_places, lambda p: p.word)).alias("first_word"),
        F.array_max(F.transform(exact_places, lambda p: p.word)).alias("last_word"),
        labels(exact_places).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p.similarity)), F.lit(0.0)).alias("score"),
        "places",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return passages.repeated(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words of it that stand in a benchmark item, ten or more in a row."""
    found = contamination.matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hits",
    )
