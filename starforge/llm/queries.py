"""Jobs over the corpus tables of one folder, each a DataFrame of (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import license_scan, near_copies, packing, page_text, personal_data, quality_model, quality_rules, secret_scan, vectors
from starforge.llm.mixing import mix_sources
from starforge.llm.spans import count_kind, spans_text
from starforge.llm.tokens import default_tokenizer
from starforge.session import checkpoint_root

MIN_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    rows = table(spark, data_dir, "embeddings")
    index = vectors.build_index(rows).checkpoint()
    return vectors.search_index(index, rows.where(F.col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a classifier trained on the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_model.train_quality(docs, table(spark, data_dir, "labels"))
    return quality_model.score_quality(docs, weights).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    base = F.filter("secrets", lambda s: s["order"] < 3)
    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *(count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    text = page_text.extract_main_text(table(spark, data_dir, "pages"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(count_kind(F.col("known"), k).alias(f"n_{k}") for k in personal_data.KINDS[:4]),
        F.sha2(spans_text(F.col("known")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("known", "found"))).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.cut_documents(table(spark, data_dir, "documents"), default_tokenizer())
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_copies.find_near_copies(table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to keep: those that pass two firm rules and that all rules together call good."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.judge_quality(table(spark, data_dir, "documents"), settled=failed).select(
        "doc_id", *quality_rules.FEATURES, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where it names one of the common families."""
    named = F.filter("licenses", lambda x: x["family"])
    starts = F.transform(named, lambda x: x["start"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return license_scan.find_licenses(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
