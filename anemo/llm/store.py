"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or else the context's checkpoint folder. Only a session in
    local mode that has neither gets a temporary folder of its own."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="anemo-llm-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder once and go on from its files.

    What follows survives lost executors without computing the table again. The files are
    removed when the application ends.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(table.schema).parquet(path)


def set_aside(table: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``table`` with all columns but ``used`` inside one named ``others``, where they can't clash with
    the columns of an operator, and the expressions that bring back all its columns."""
    others = [F.col(f"`{c}`") for c in table.columns if c not in used]
    back = [F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in table.columns]
    return table.select(*used, F.struct(F.lit(True).alias("set aside"), *others).alias("others")), back
