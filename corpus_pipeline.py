"""Turn raw documents into a training corpus: one stage after another, each stored before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.decontamination import decontaminated
from blotter.llm.language import with_language
from blotter.llm.mixing import mixed
from blotter.llm.near_duplicates import one_of_each
from blotter.llm.secrets import redacted
from blotter.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put each text's language into ``lang``; drop documents whose language cannot be told."""
    return with_language(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets inside texts."""
    return redacted(docs)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents until sources have their target weights."""
    return mixed(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", no_near_duplicates),
    ("decontamination", no_benchmark_passages),
    ("secrets", masked_secrets),
    ("mix", target_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is kept as Parquet in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
