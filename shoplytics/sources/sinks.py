"""Publishing tables and CSV exports.

Tables are written to a fresh version folder and only then made visible, by
replacing a catalog view in one metadata operation, so readers see either
the previous complete table or the new complete one, never a partial write.
Old version folders are left in place for readers still using them.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a fresh temporary
    folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="shoplytics-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
        return base
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, e.g. ``work_dir(spark, "tables", "sales")``."""
    return "/".join([shared_dir(spark), "shoplytics", *parts])


def new_version() -> str:
    """A sortable, unique version folder name."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(
    df: DataFrame,
    location: str,
    name: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``location`` and publish it.

    The new version becomes visible (as view ``name``, when given) only after
    the write has committed. Returns the published table, read back with the
    column order and types of ``df``. Rows are grouped by partition before
    they are written, so the number of files follows the size of the data.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{new_version()}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return read_published(spark, path, df)


SALES_WRITE_MODES = ("append", "replace_months")


def write_sales_table(
    df: DataFrame, target: str, mode: str = "append", months: Sequence[str] = ()
) -> DataFrame:
    """Add monthly sales rows to the month-partitioned table at ``target``.

    ``append`` adds the rows, for loading months one at a time as they
    arrive. ``replace_months`` rewrites only the month partitions present in
    ``df`` (dynamic partition overwrite), for reloading a month that was
    delivered again; other months stay as they are. Name the reloaded
    ``months`` too: those without a row in ``df`` are emptied. Returns the
    whole table read back with ``df``'s columns and types.
    """
    if mode not in SALES_WRITE_MODES:
        raise ValueError(f"mode must be one of {SALES_WRITE_MODES}, not {mode!r}")
    writer = df.hint("rebalance", "month").write.partitionBy("month")
    if mode == "append":
        writer = writer.mode("append")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(target)
    if mode == "replace_months" and months:
        filled = {r[0] for r in df.select("month").distinct().collect()}  # month names
        for month in sorted(set(months) - filled):
            df.limit(0).drop("month").write.mode("overwrite").parquet(f"{target.rstrip('/')}/month={month}")
    return read_published(df.sparkSession, target, df)


def read_published(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table back with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def checkpoint_table(df: DataFrame, name: str, as_files: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from it.

    Cuts the lineage (a lost executor recomputes from the saved copy, not
    from the raw tables) and lets a result used several times be computed
    once. ``name`` labels the purpose for readers of the code. With ``as_files``
    the copy is a Parquet table: it is compressed, a reader takes only the columns
    it needs, and joins are planned by its real size, not by an estimate.
    """
    if as_files:
        return publish_table(df, work_dir(df.sparkSession, "checkpoints", name))
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Header line on; keep leading and trailing spaces of text fields as they are.
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_single_csv(df: DataFrame, location: str, order_by: Sequence) -> tuple[str, DataFrame]:
    """Write a small report as one CSV part file with a header line.

    Rows are written in ``order_by`` order. Returns the folder written and
    the rows read back from it with ``df``'s types.
    """
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/{new_version()}"
    (
        df.coalesce(1)
        .sortWithinPartitions(*order_by)
        .write.options(**_CSV_OPTIONS)
        .csv(path)
    )
    back = spark.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)
    return path, back


def csv_header(path: str) -> str:
    """First line of the single CSV part file written to ``path`` (local or mounted)."""
    import glob
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    (part,) = glob.glob(os.path.join(local, "part-*.csv"))
    with open(part, encoding="utf-8") as fh:
        return fh.readline().rstrip("\n")

