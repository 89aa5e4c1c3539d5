"""Publishing tables so that a rerun or a restart never leaves mixed or doubled results.

Every version of a table is written to a folder of its own, ``<root>/<name>/<number>``, and stays there. It
becomes the current one when an empty file with its number appears under ``_committed``: that is one step on every file
system, object stores too. A write that was stopped has no such file and is never read. Readers
that opened a version before a rerun finish on it. Old versions stay until an operator prunes them.

For readers that know only SQL, ``point_view`` lets a view of the catalog name the current version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leakaudit.sources import files
from leakaudit.sources.tables import write_csv

_COMMITTED = "_committed"


def committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of a table's current version, or None if it was never published."""
    done = files.list_files(spark, f"{root}/{name}/{_COMMITTED}")
    return f"{root}/{name}/{max(done)}" if done else None


def _publish(df: DataFrame, root: str, name: str, write: Callable[[DataFrame, str], None]) -> tuple[str, int]:
    spark = df.sparkSession
    taken = [int(v) for v in files.list_dirs(spark, f"{root}/{name}") if v != _COMMITTED]
    number = f"{max(taken, default=0) + 1:08d}"
    path = f"{root}/{name}/{number}"
    observed = Observation(f"publish_{name}")
    write(df.observe(observed, F.count(F.lit(1)).alias("rows")), path)
    files.create_marker(spark, f"{root}/{name}/{_COMMITTED}/{number}")
    return path, int(observed.get["rows"])


def publish_table(df: DataFrame, root: str, name: str) -> tuple[str, int]:
    """Write df as the new version of table ``name``; returns its path and row count.

    The row count is observed during the write itself, with no second pass.
    """
    return _publish(df, root, name, lambda out, path: out.write.parquet(path))


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = committed_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(path)


def point_view(spark: SparkSession, root: str, name: str, view: str) -> None:
    """Let the catalog view ``view`` show the current version of a table from now on."""
    path = committed_version(spark, root, name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")


def export_csv(df: DataFrame, root: str, name: str, single_file: bool = False) -> tuple[str, int]:
    """Write df as CSV with a header as the new version of an export; returns its path and row count.

    ``single_file`` is for small reports only: it funnels the rows through one task.
    """
    return _publish(df, root, name, lambda out, path: write_csv(out.coalesce(1) if single_file else out, path))
