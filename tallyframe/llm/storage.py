"""Tables and files in the shared folder that every executor reaches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then start from files that outlive any executor, and rows that were dealt
    out at random stay as they were dealt.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str):
    """The file system of ``uri`` and the path within it, for tasks that read or write files."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def stored_batches(folder: str, rows: int = 65_536) -> Iterator[pa.RecordBatch]:
    """The rows of a stored Parquet folder, for tasks that need a whole table but never all of it at once."""
    import pyarrow.parquet as pq
    from pyarrow import fs

    store, path = open_store(folder)
    for file in sorted(found.path for found in store.get_file_info(fs.FileSelector(path)) if found.path.endswith(".parquet")):
        with store.open_input_file(file) as source:
            yield from pq.ParquetFile(source).iter_batches(batch_size=rows)
