"""Tables and files that a run writes to storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run, under the session's ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder; a cluster needs the setting.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not (spark.sparkContext.master or "").startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="docsift-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once as Parquet and read back: later steps neither recompute nor depend on executors."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def new_file(folder: str, kind: str) -> tuple[str, object]:
    """The path and open stream of a new file in folder; for use inside tasks.

    Each attempt of a task gets a name of its own and reports it with its result,
    so files of lost or repeated attempts are never read.
    """
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{kind}"
    return f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str):
    """A file opened for reads at any position; local files are memory-mapped by the operating system."""
    files, inner = fs.FileSystem.from_uri(path)
    return files.open_input_file(inner)
