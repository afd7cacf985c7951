"""Intermediate tables in the session's shared folder.

A written table cuts the lineage: work that runs after it survives the loss of
an executor without repeating what came before.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from retailflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def compressed(batch: pa.RecordBatch) -> bytes:
    """A batch as one compressed value, for rows that travel together."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def uncompressed(value: bytes) -> pa.RecordBatch:
    """The batch that ``compressed`` took."""
    return pa.ipc.open_stream(value).read_next_batch()
