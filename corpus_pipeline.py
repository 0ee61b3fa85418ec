"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; its result is written as
Parquet and read back, so a stage never repeats earlier work.  A run that has a name can be
started again after a stop, and goes on after its last finished stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import language, lines, mixing, packing, simhash
from hearth.llm.common import keep_rows
from hearth.session import shared_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language, known or not: those without any letter go."""
    found = language.identify(docs)
    return keep_rows(docs, found, F.col("has_letters"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines whose template recurs across documents, all but the first time."""
    cleaned = lines.without_recurring(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_rows(docs, simhash.near_duplicates(docs, shingle=3, distance=3), F.col("kept"), once=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that the sources meet their target weights; some are repeated."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return packing.pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]
#: Which stages of a run are complete, and where their results are.
FINISHED = "stage string, path string"


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the packed pieces.

    Stages that an earlier run of the same ``name`` finished are read back instead of done
    again, so a name stands for one state of the table.  Two runs of one name must not
    overlap.  Without a name, every run starts anew.
    """
    folder = f"{shared_dir(spark)}/corpus-{name or uuid4().hex}"
    spark.createDataFrame([], FINISHED).write.mode("append").parquet(f"{folder}/finished")
    finished = {r.stage: r.path for r in spark.read.schema(FINISHED).parquet(f"{folder}/finished").collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage, function in STAGES:
        if stage not in finished:
            finished[stage] = f"{folder}/{stage}-{uuid4().hex}"
            function(spark, docs, sf_dir).write.parquet(finished[stage])
            record = spark.createDataFrame([(stage, finished[stage])], FINISHED)
            record.write.mode("append").parquet(f"{folder}/finished")
        docs = spark.read.parquet(finished[stage])
    return docs
