"""From raw documents to training tokens: the corpus operators in order, each on what the last kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return documents.
``run`` writes each stage's result to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.llm import contamination, line_runs, near_duplicates, pieces, quality
from anemo.llm.store import written


def _recounted(documents: DataFrame) -> DataFrame:
    """Documents whose text was cut, with the number of characters that it has now."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that many documents of a source share."""
    return _recounted(quality.apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that occur earlier in the corpus."""
    return _recounted(line_runs.remove_copied_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left as subword pieces."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("subword encoding", encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
