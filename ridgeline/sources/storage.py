"""Shared storage for job outputs and lineage cuts.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; every run gets a folder of its own, so runs never
collide. On a local master with no such setting a temporary folder is taken
and registered as the checkpoint directory; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    option = spark.sparkContext._jsc.sc().getCheckpointDir()
    return option.get() if option.isDefined() else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the executors can reach"
        )
    root = tempfile.mkdtemp(prefix="ridgeline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ridgeline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_folder(spark: SparkSession, table: str, tables_dir: str) -> str:
    """The lasting folder of a ``table`` that a job derives from ``tables_dir``.

    It is the same in every run, so that a rerun replaces what readers find
    there (see ``new_version``).
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/ridgeline/{table}/{source}"


def replace_table(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``table_dir`` and read it back."""
    version = new_version(table_dir)
    write_table(df, version, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint directory.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike caching or local checkpoints, and it cuts the plan so later stages
    do not recompute the scan and shuffles above it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "errorifexists",
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as a table at ``path`` with Spark's save ``mode``.

    The default refuses an existing path. With ``mode="overwrite"`` on a
    partitioned table only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_tables(
    tables: Mapping[str, DataFrame],
    out_dir: str,
    mode: str = "errorifexists",
    concurrency: int = 4,
) -> dict[str, str]:
    """Write independent tables under ``out_dir``, several jobs at a time.

    Spark runs jobs submitted from different threads side by side, so small
    aggregations that each leave most executors idle share the cluster
    instead of queueing. Returns the path of each table.
    """
    paths = {name: f"{out_dir}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [
            pool.submit(write_table, df, paths[name], (), mode) for name, df in tables.items()
        ]
        for f in futures:
            f.result()
    return paths


def new_version(table_dir: str) -> str:
    """Folder for a new version of the table at ``table_dir``.

    Versions are named by UTC time (to the microsecond) plus a random suffix,
    so their names sort in the order they were made. Nothing is deleted: a
    rerun adds a version and readers move to it.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_dir.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table_dir: str) -> str:
    """The newest committed version folder of ``table_dir``.

    A version counts once Spark has committed it (its ``_SUCCESS`` marker
    exists), so a failed or running write is never read.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")
        ):
            return f"{table_dir.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no committed version under {table_dir}")


def committed_parts(spark: SparkSession, table_dir: str, key: str) -> dict[str, str]:
    """The newest committed version of each part of a table, by the part's name.

    Parts lie in folders ``key=name`` under ``table_dir``, each written as
    versions of its own (see ``new_version``). A table without any is empty.
    """
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{key}=*/version=*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(st.getPath().getParent().toString() for st in fs.globStatus(done) or [])
    return {path.split("/")[-2].removeprefix(f"{key}="): path for path in versions}
