"""Table access and session settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: timestamps in UTC, adaptive execution with skew
# handling so a hot key does not pin one task.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder; callers select only the columns they
    need so the scan reads no more than that."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str,
                 files_per_batch: int | None = None) -> DataFrame:
    """The files of a table as a stream, also those that arrive later."""
    configure(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A table stored as a single file is streamed through a pattern naming it,
    # with the data folder as the base path.
    return reader.option("basePath", data_dir).parquet(table_path(data_dir, name) + "*")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output tables, from
    ``spark.checkpoint.dir``. Without it a session on one machine gets a
    temporary folder; a cluster needs the setting."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not (spark.sparkContext.master or "").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="docsift-")
    return path


def new_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The path of a folder for one run, under root (the shared folder by
    default). Its name is new, so no run touches what another has written."""
    return os.path.join(root or shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, root: str | None = None, by: str | None = None) -> DataFrame:
    """The rows of df written once as Parquet and read back, so that later steps
    see exactly the same rows, also after lost executors. ``by`` names a column
    whose values get a folder each."""
    folder = new_folder(df.sparkSession, name, root)
    (df.write.partitionBy(by) if by else df.write).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def config_rows(df: DataFrame) -> list:
    """The distinct rows of a configuration table (analyzer rules, declared
    fields). They describe mappings and do not grow with the documents."""
    return df.distinct().collect()
