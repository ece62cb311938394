"""Warehouse tables with all-or-nothing replacement.

Each table lives under ``root/<name>/`` as immutable version folders
(``v=<run id>``). The list of commits, ``root/_committed``, tells which of them readers should see. Usually that
is one; a refresh adds a segment instead: a folder that holds some days anew, and stands in for the
rows that earlier segments have for these days. A write first fills its new folders and
only then appends one entry for all tables it changed; no entry is ever replaced. So a job stopped at any
point leaves all tables as they were and its own folders unreferenced:
nobody reads half a table, or one new table beside an old one. A rerun writes fresh folders and commits them. Older
versions are left for the operator to expire; this module never deletes data it did not write in the
same call.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_committed"
_COMMIT = "number long, name string, day_column string, segments array<struct<version: string, days: array<string>>>"


@dataclass(frozen=True)
class Segment:
    """A version folder, and the days of which earlier segments' rows no longer count; None stands for rows without a day."""

    version: str
    days: tuple[dt.date | None, ...] = ()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version_id() -> str:
    return uuid.uuid4().hex


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """All commits, or None before the first. A list that exists but cannot be read raises."""
    commits = table_path(root, POINTER)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(_COMMIT).json(commits)


def committed_segments(spark: SparkSession, root: str, name: str) -> tuple[str | None, list[Segment]]:
    """The day column and the segments of a table, oldest first; none if it was never committed."""
    commits = _commits(spark, root)
    latest = commits and commits.filter(F.col("name") == name).orderBy(F.desc("number"), F.desc("segments")).first()
    if not latest:
        return None, []
    return latest["day_column"], [
        Segment(segment["version"], tuple(day and dt.date.fromisoformat(day) for day in segment["days"])) for segment in latest["segments"]]


def committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version id of a table, or None if it was never committed."""
    segments = committed_segments(spark, root, name)[1]
    return segments[-1].version if segments else None


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, not yet visible version of table ``name``; return its id.

    ``sort_by`` orders rows inside each file, so Parquet row-group statistics
    on those columns let readers skip data.
    """
    version = new_version_id()
    if partition_by:
        # Cluster rows by partition value so each partition folder gets few
        # files; rebalance (unlike repartition) lets a huge partition be split.
        df = df.hint("rebalance", *partition_by)
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *(sort_by or []))
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_path(root, name)}/v={version}")
    return version


def commit_tables(spark: SparkSession, root: str, tables: dict[str, tuple[str | None, list[Segment]]]) -> None:
    """Let readers see these day columns and segments of all ``tables``, from one moment on."""
    commits = _commits(spark, root)
    number = (commits.agg(F.max("number")).first()[0] or 0) + 1 if commits else 1
    rows = [(number, name, day_column, [(segment.version, [day and day.isoformat() for day in segment.days]) for segment in segments])
            for name, (day_column, segments) in tables.items()]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").json(table_path(root, POINTER))


def commit_version(spark: SparkSession, root: str, name: str, version: str) -> str:
    """Make ``version`` the whole table. Returns its folder."""
    commit_tables(spark, root, {name: (None, [Segment(version)])})
    return f"{table_path(root, name)}/v={version}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and commit it.

    Returns the committed folder. Spark raises if any task fails, so a
    version is only committed once all its files are in place.
    """
    version = write_version(df, root, name, partition_by, sort_by)
    return commit_version(df.sparkSession, root, name, version)


def segments_query(root: str, name: str, day_column: str | None, segments: list[Segment], columns: list[str] | None = None) -> str:
    """SQL that reads a table from its segments, each without the days that a later one replaces."""
    shown = ", ".join(f"`{column}`" for column in columns) if columns else "*"
    parts = []
    for place, segment in enumerate(segments):
        hidden = {day for later in segments[place + 1 :] for day in later.days}
        days = ", ".join(f"DATE'{day}'" for day in sorted(hidden - {None}))
        tests = ([f"coalesce(`{day_column}` NOT IN ({days}), true)"] if days else []) + (
            [f"`{day_column}` IS NOT NULL"] if None in hidden else [])
        parts.append(f"SELECT {shown} FROM parquet.`{table_path(root, name)}/v={segment.version}`" + (f" WHERE {' AND '.join(tests)}" if tests else ""))
    return " UNION ALL ".join(parts)


def committed_query(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> str:
    """SQL that reads the committed rows of a table."""
    day_column, segments = committed_segments(spark, root, name)
    if not segments:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return segments_query(root, name, day_column, segments, columns)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The committed rows of a warehouse table, optionally in a column order."""
    return spark.sql(committed_query(spark, root, name, columns))


def require_table_before(spark: SparkSession, root: str, name: str, start: object) -> bool:
    """Whether table ``name`` exists; a merge that begins at ``start`` may not begin a new table.

    Earlier days would be missing from it.
    """
    exists = committed_version(spark, root, name) is not None
    if not exists and start is not None:
        raise ValueError(f"table {name!r} has no committed version under {root}; merge all landed days first, without a start")
    return exists
