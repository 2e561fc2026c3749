"""From raw documents to a training mix, in five stages.

Each stage reads the table that the stage before it wrote.  ``run`` applies all
of them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.decontaminate import drop_contaminated
from smogwatch.llm.line_quality import clean_documents
from smogwatch.llm.mixing import mix_sources
from smogwatch.llm.near_dedup import drop_near_duplicates
from smogwatch.llm.stored import stored
from smogwatch.llm.substring_dedup import remove_repeats

#: How often the last stage may read a source in full.
MAX_REPEATS = 2.0


def _with_size(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that are too short, repetitive or mostly failing."""
    return _with_size(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; a document left without text goes."""
    return _with_size(remove_repeats(docs).where("trim(text) <> ''").drop("n_removed"))


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources are as even as two passes over each allow."""
    return mix_sources(docs, max_repeats=MAX_REPEATS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each but the last is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
