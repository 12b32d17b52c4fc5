"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Folders to delete when each active ``short_lived_copies`` scope exits, innermost scope last.
_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def scratch_folder(spark: SparkSession, purpose: str, create: bool = False) -> str:
    """The path of a new folder inside the shared one that ``spark.checkpoint.dir`` names."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_root()
    folder = f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"
    if create:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(path)
    return folder


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="ridgecast-")


def materialise(rows: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write the rows to shared storage and read them back to truncate lineage and get accurate size statistics.

    With ``keep``, the copy outlives the innermost ``short_lived_copies`` scope, so it can be that scope's result.
    """
    path = _allocate_materialisation_path(rows.sparkSession, purpose, keep)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise_bucketed(
    rows: DataFrame, key: str, num_buckets: int, purpose: str, keep: bool = False
) -> DataFrame:
    """Like ``materialise``, but bucket by ``key`` so later aggregations and joins on it avoid a shuffle.

    Spark only gets bucketing metadata from its catalogue, so the copy is registered as a table until it is loaded.
    """
    spark = rows.sparkSession
    table_name = f"working_copy_{uuid4().hex}"
    _, path = resolve_hadoop_path(
        spark, _allocate_materialisation_path(spark, purpose, keep)
    )
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=path.toString(), compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _allocate_materialisation_path(
    spark: SparkSession, purpose: str, keep: bool
) -> str:
    path = scratch_folder(spark, purpose)
    if scopes := _active_scopes.get()[: -1 if keep else None]:
        scopes[-1].append(path)
    return path


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialise`` created within this scope."""
    created_folders = []
    token = _active_scopes.set((*_active_scopes.get(), created_folders))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in created_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows across several actions. Lineage is kept, so partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
