"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the tables) and works on what the stage before
it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import mixing, near_copies, packing, quality_model, queries, secret_scan
from starforge.llm.tokens import default_tokenizer
from starforge.session import checkpoint_root, work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    weights = quality_model.train_quality(docs, queries.table(spark, sf_dir, "labels"))
    return quality_model.score_quality(docs, weights, score_col="_score").where(
        F.col("_score") >= queries.MIN_SCORE
    ).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_copies.keep_one_copy(docs, near_copies.find_near_copies(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of every secret."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 2048."""
    return packing.place_pieces(packing.cut_documents(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", drop_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored in the shared folder."""
    checkpoint_root(spark)
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
