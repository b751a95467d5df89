"""Batch-partitioned output tables and the shared work folder.

Every output of a job is a Parquet table partitioned by ``batch_name`` (the
file it came from). Rerunning a file replaces that file's partition in every
target, so a rerun never appends twice. Spark's dynamic partition overwrite
does the replacement; a batch that produces no rows in a target is cleared by
naming its partition, because dynamic overwrite leaves partitions it does not
write.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Spark escapes in partition folder names.
_PARTITION_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/brokerledger/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own as Parquet and read back.

    Steps that use a result several times then work it out once, and each reads only its own columns.
    """
    path = new_run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other side by side; returns their results in order.

    Most of a small write is planning and waiting for its last tasks, which leaves executors idle.
    All steps end before the first error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        begun = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in begun]


def partition_dir(table_path: str, column: str, value: str) -> str:
    escaped = "".join(
        f"%{ord(ch):02X}" if (ch in _PARTITION_ESCAPES or ord(ch) < 0x20) else ch for ch in value
    )
    return f"{table_path}/{column}={escaped}"


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None if it was never written. Any other failure to read it is raised."""
        try:
            found = self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise
        if dict(found.dtypes).get("batch_name", "string") == "string":
            return found  # reading it again would list all its files again
        # A file name such as 20240101 must stay text when it is read back from its folder's name.
        kinds = [T.StructField(f.name, T.StringType()) if f.name == "batch_name" else f for f in found.schema]
        return self.spark.read.schema(T.StructType(kinds)).parquet(self.path(name))

    def _parts(self, name: str, batches: list[str]) -> set[tuple[str, str]] | None:
        """Each of ``batches`` with the stored parts that hold its rows, or None if there is no table; no column is read."""
        stored = self.read(name)
        if stored is None:
            return None
        if not batches:
            return set()
        parts = stored.filter(F.col("batch_name").isin(*batches)).select("batch_name", "_metadata.file_path")
        return {tuple(r) for r in parts.distinct().collect()}

    def replace_batches(self, name: str, df: DataFrame, batches: Iterable[str]) -> None:
        """Write ``df`` so that each listed batch holds exactly its new rows.

        ``df`` must carry ``batch_name``; ``batches`` are all batches being
        (re)processed, including those whose new output is empty.
        """
        path, batches = self.path(name), list(batches)
        before = self._parts(name, batches)
        # Rebalance on the file name: adaptive execution packs each file's
        # rows into few output files and splits a very large file over
        # several tasks, instead of every task writing a file per batch.
        # A single file stays with the tasks that made its rows: gathering them would leave the writing to one.
        packed = df.hint("rebalance", "batch_name") if len(batches) > 1 else df
        (
            packed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_name")
            .parquet(path)
        )
        # Dynamic overwrite leaves the partitions of files that now have no rows, with their old
        # parts, and a table that never had any needs one empty part to be readable.
        cleared = sorted({batch for batch, _ in before & self._parts(name, batches)}) if before else []
        if before is None and self.read(name) is None:
            cleared = batches[:1]
        blank = self.spark.createDataFrame([], df.drop("batch_name").schema)
        for batch in cleared:
            blank.write.mode("overwrite").parquet(partition_dir(path, "batch_name", batch))

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Write a whole table and return it read back (lineage cut)."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))


def batch_names(df: DataFrame) -> list[str]:
    """The distinct file names of a feed (one per delivered file, a small list)."""
    return sorted(r[0] for r in df.select("batch_name").distinct().collect() if r[0] is not None)


def with_load_columns(df: DataFrame, user: str, now, status: str = "PENDIENTE") -> DataFrame:
    """Load user, load time and status added to rows appended to a history."""
    return df.withColumns(
        {
            "load_user": F.lit(user),
            "loaded_at": F.lit(now).cast("timestamp"),
            "status": F.lit(status),
        }
    )
