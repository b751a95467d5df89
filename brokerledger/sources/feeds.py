"""Feed files: delimited text, routing by file name, line counts per file.

Feeds arrive as files whose name carries the flow code (``MVCAR`` credit,
``MVFID`` surety, ``COMRM`` commission, ``MVREC`` receipts, ``POLTOM``
policyholders) and the file date. The name of the file is the batch: the
unit of lineage and of reprocessing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Flow of a file, by the code its name contains (first match wins, case matters).
FLOW_CODES = [("MVCAR", "credit"), ("MVFID", "surety"), ("COMRM", "commission")]
NO_FLOW = "none"


def read_delimited_feed(spark: SparkSession, paths: str | Sequence[str], sep: str = "|") -> DataFrame:
    """Rows of headerless delimited UTF-8 files: ``file_name``, ``line_no`` from 1 and ``fields``.

    An empty field is NULL; all else stays as delivered, quotes and backslashes too. Folders named
    ``column=value`` under ``paths`` become columns. A file may be read in any number of pieces: each
    piece counts its lines, and a line's number is its place in the piece plus the lines of the pieces before.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    lines = lines.withColumns({
        "file_name": F.col("_metadata.file_name"),
        "__path": F.col("_metadata.file_path"),
        "__piece": F.col("_metadata.file_block_start"),
        "__at": F.monotonically_increasing_id(),
    })
    pieces = lines.groupBy("__path", "__piece").agg(F.min("__at").alias("__first"), F.count("*").alias("__lines"))
    before = Window.partitionBy("__path").orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("__before", F.coalesce(F.sum("__lines").over(before), F.lit(0))).drop("__lines")
    fields = F.transform(F.split("value", _literally(sep), -1), lambda f: F.nullif(f, F.lit("")))
    numbered = lines.join(pieces, ["__path", "__piece"])
    return numbered.withColumns(
        {"line_no": (F.col("__at") - F.col("__first") + F.col("__before") + 1).cast("bigint"), "fields": fields}
    ).drop("value", "__path", "__piece", "__at", "__first", "__before")


def _literally(sep: str) -> str:
    return "".join(f"\\x{{{ord(sign):x}}}" for sign in sep)


def flow_of(name: str | Column) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    out = None
    for code, flow in FLOW_CODES:
        cond = c.contains(code)
        out = F.when(cond, F.lit(flow)) if out is None else out.when(cond, F.lit(flow))
    return out.otherwise(F.lit(NO_FLOW))


def route_feeds(feeds: Sequence[DataFrame]) -> DataFrame:
    """Every distinct file name with its flow and the rows carrying it."""
    names = None
    for f in feeds:
        part = f.select("batch_name")
        names = part if names is None else names.unionByName(part)
    counted = names.groupBy("batch_name").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("batch_name", flow_of("batch_name").alias("flow"), "rows")


def distinct_lines(feed: DataFrame, name: str) -> DataFrame:
    """Lines per file before and after removing exact repeats (NULL equals NULL).

    One shuffle on the whole line: repeats collapse in a partial aggregate
    before it, then a small aggregate per file counts lines and groups.
    """
    fields = [c for c in feed.columns if c != "line_no"]
    per_line = feed.groupBy(*fields).agg(F.count(F.lit(1)).alias("__copies"))
    return per_line.groupBy("batch_name").agg(
        F.sum("__copies").cast("bigint").alias("total_lines"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_lines"),
    ).select(F.lit(name).alias("feed"), "batch_name", "total_lines", "distinct_lines")
