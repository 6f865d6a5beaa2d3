"""Result folders: columnar, optionally partitioned, replaced on every run.

Writing with ``mode("overwrite")`` makes a rerun replace the previous output,
never append to it.  With ``partition_by`` and dynamic partition overwrite only
the partitions present in the new result are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_results(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    dynamic_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what a previous run wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a result folder written by ``write_results``."""
    return spark.read.parquet(path)
