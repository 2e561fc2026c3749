"""The text operators with production settings, over a folder of tables.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
Parquet.  Every function reads whole tables and returns one row for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import personal_data as personal, quality_neighbours, toxicity as toxic_texts, url_filter
from smogwatch.llm.collocations import collocations
from smogwatch.llm.decontaminate import benchmark_overlap
from smogwatch.llm.html_text import extract_text
from smogwatch.llm.line_quality import line_quality
from smogwatch.llm.mixing import mix_sources
from smogwatch.llm.near_dedup import near_duplicates
from smogwatch.llm.substring_dedup import remove_repeats
from smogwatch.llm.whitening import whiten

#: Scores from here on count as label 1.
PREDICT_FROM = 0.3
MAX_REPEATS = 2.0
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def _labelled(spark: SparkSession, folder: str, label: str, learn: Column, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, picked by a hash of their id."""
    picked = (
        _read(spark, folder, "labels")
        .where(learn & F.col(label).isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .select("doc_id", F.col(label).alias("label"))
    )
    return _read(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def _predicted(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= PREDICT_FROM, 1).otherwise(0).alias("predicted")
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from training."""
    held_out = _fold(F.col("doc_id"), 4) == 2
    model = toxic_texts.train(_labelled(spark, folder, "toxic", ~held_out, toxic_texts.TRAINING_TEXTS))
    return _predicted(toxic_texts.toxicity(_read(spark, folder, "documents"), model), held_out)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from training."""
    held_out = _fold(F.col("doc_id"), 5) == 0
    model = quality_neighbours.train(_labelled(spark, folder, "quality", ~held_out, quality_neighbours.TRAINING_TEXTS))
    return _predicted(quality_neighbours.quality(_read(spark, folder, "documents"), model), held_out)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside every document."""
    return benchmark_overlap(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_read(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, at a Jaccard similarity of 0.85."""
    return near_duplicates(_read(spark, folder, "documents"), shingle_words=5, percent=85)


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_read(spark, folder, "pages"), URL_RULES, model)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeats(_read(spark, folder, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with their texts, pass by pass, for the most even mix with at most two passes over a source."""
    return mix_sources(_read(spark, folder, "documents"), max_repeats=MAX_REPEATS)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict for every document."""
    return line_quality(_read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened coordinates of every embedding; a deviation beyond 64 bits is null."""
    white = whiten(_read(spark, folder, "embeddings"), components=8)
    return white.select(
        "vec_id", "component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", "explained", "identity_error"
    )


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(_read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans as ``kind:start:end``."""
    docs = _read(spark, folder, "documents")
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(personal.TRAINING_TEXTS)
    found = personal.personal_data(docs, personal.train(docs.join(F.broadcast(picked), "doc_id", "left_semi")))
    usual = F.filter("spans", lambda span: span.usual)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.expr(f"CAST(size(filter(spans, s -> s.usual AND s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
