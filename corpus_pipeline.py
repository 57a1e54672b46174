"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read back as the next one's docs. All but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.mixing import cycling_weights, mix_sources
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality import quality_model, score_quality
from eventlens.llm.repeated_lines import drop_repeated_lines
from eventlens.sources.staging import stage_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted to `labels`, takes for good ones."""
    return score_quality(docs, quality_model(spark, data_dir)).filter("score >= 0.5").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without long lines that at least five share; one document keeps each."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text")).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """As many words as before, with sources weighing 1, 2, 3 in turn; a document may come up to three times."""
    return mix_sources(docs, cycling_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents and their places in sequences of 2048."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
