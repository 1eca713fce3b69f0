"""A keyed table kept as numbered, complete versions.

Plain Parquet cannot be rewritten in place by a plan that reads it, so every change writes a
new complete version `v=<n>` next to the old ones, and readers take the newest version whose
write committed (it holds `_SUCCESS`).  Readers therefore see the old or the new table, never a
partial one.  One writer per table is assumed; a table format with MERGE can replace this.

A version also names the loads it holds, so that a load can tell whether it was applied before.

A small batch does not rewrite the table: `write_changes` stores only the rows it adds, replaces or
removes, beside the version they change.  Readers combine both, and every few changes a new complete
version takes them in.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loomstat.operators.joins import sized_side

_PREFIX = "v="
_REMOVED = "__removed"
COMPLETE_AFTER = 8  # changes, after which a complete version is written


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers whose write finished, ascending."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:08d}"


def has_version(spark: SparkSession, table_dir: str, version: int) -> bool:
    return path_exists(spark, version_path(table_dir, version) + "/_SUCCESS")


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def _schema_path(table_dir: str, version: int) -> str:
    return version_path(table_dir, version) + ".schema.json"


def _loads_path(table_dir: str, version: int) -> str:
    return version_path(table_dir, version) + ".loads.json"


def applied_loads(spark: SparkSession, table_dir: str) -> list[str]:
    """Identities of the loads that the newest committed version, with its changes, holds."""
    version = latest_version(spark, table_dir)
    if version is None:
        return []
    text = _read_text(spark, _loads_path(table_dir, version))
    return (json.loads(text) if text else []) + applied_loads(spark, _changes_dir(table_dir, version))


def in_folders(df: DataFrame, columns: tuple[str, ...]):
    """A writer that puts rows into one folder per value of `columns`.

    Folders are named by copies (`by_<column>`), and the files keep the columns themselves: a folder
    name cannot tell an empty string from null.
    """
    copies = {f"by_{c}": F.col(c) for c in columns}
    return df.withColumns(copies).write.partitionBy(*copies)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """One committed version, read with the schema it was written with (so an empty version,
    which has no data files, still reads as an empty table)."""
    schema = _read_text(spark, _schema_path(table_dir, version))
    reader = spark.read
    if not schema:
        return reader.parquet(version_path(table_dir, version))
    schema = StructType.fromJson(json.loads(schema))
    stored = reader.schema(schema).parquet(version_path(table_dir, version))
    return stored.select(*[F.col(f"`{name}`") for name in schema.names])


def _changes_dir(table_dir: str, version: int) -> str:
    return version_path(table_dir, version) + ".changes"


def read_current(spark: SparkSession, table_dir: str, key: str = "md5_id") -> DataFrame | None:
    """The newest committed version with its changes, or None when the table does not exist.

    Only a table that was changed needs its `key`: a key's last change replaces its stored row.
    """
    version = latest_version(spark, table_dir)
    if version is None:
        return None
    stored = read_version(spark, table_dir, version)
    folder = _changes_dir(table_dir, version)
    pieces = [read_version(spark, folder, n).withColumn("__change", F.lit(n))
              for n in committed_versions(spark, folder)]
    if not pieces:
        return stored
    changes = reduce(DataFrame.unionByName, pieces)
    if len(pieces) > 1:
        columns = [F.col(f"`{c}`") for c in changes.columns]
        changes = changes.groupBy(key).agg(F.max_by(F.struct(*columns), "__change").alias("last")
                                           ).select("last.*")
    changed = sized_side(changes.select(F.col(key).alias("__key")))
    kept = stored.join(changed, F.col(key).eqNullSafe(F.col("__key")), "left_anti")
    return kept.select(*stored.columns).unionByName(
        changes.where(~F.col(_REMOVED)).select(*stored.columns))


def write_changes(rows: DataFrame | None, table_dir: str, removed: DataFrame | None = None,
                  key: str = "md5_id", loads: list[str] | None = None,
                  partition_by: tuple[str, ...] = (), ranges: tuple[str, ...] = ()) -> None:
    """Adds or replaces `rows` and takes out the keys in `removed`, writing nothing else.

    Each key may occur once in all.  `loads` names the loads that these changes hold.  After
    `COMPLETE_AFTER` changes the table is written anew, with `partition_by` and `ranges`.
    """
    spark = (removed if rows is None else rows).sparkSession
    version = latest_version(spark, table_dir)
    schema = read_version(spark, table_dir, version).schema
    parts = [] if rows is None else [rows.select(*schema.names).withColumn(_REMOVED, F.lit(False))]
    if removed is not None:
        parts.append(removed.select(*[
            F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields], F.lit(True).alias(_REMOVED)))
    folder = _changes_dir(table_dir, version)
    held = applied_loads(spark, folder)
    write_version(reduce(DataFrame.unionByName, parts), folder, loads=held + (loads or []))
    if len(committed_versions(spark, folder)) >= COMPLETE_AFTER:
        write_version(read_current(spark, table_dir, key), table_dir, partition_by=partition_by,
                      ranges=ranges)


def write_version(df: DataFrame, table_dir: str, version: int | None = None,
                  partition_by: tuple[str, ...] = (), ranges: tuple[str, ...] = (),
                  loads: list[str] | None = None) -> int:
    """Write `df` as a new complete version; returns its number.

    Passing an explicit `version` makes the write idempotent for retried micro-batches: a version
    that already committed is left as it is.  `ranges` deals the rows by ranges of these columns, so
    that each task writes to few of the folders that `partition_by` makes.  `loads` names the loads
    the version holds; without it, those of the version before stay.
    """
    spark = df.sparkSession
    if version is None:
        current = latest_version(spark, table_dir)
        version = 1 if current is None else current + 1
    elif has_version(spark, table_dir, version):
        return version
    _write_text(spark, _schema_path(table_dir, version), df.schema.json())
    loads = applied_loads(spark, table_dir) if loads is None else loads
    _write_text(spark, _loads_path(table_dir, version), json.dumps(loads))
    out = df.repartitionByRange(*ranges) if ranges else df
    writer = in_folders(out, partition_by) if partition_by else out.write
    writer.mode("overwrite").parquet(version_path(table_dir, version))
    return version


def append_rows(df: DataFrame, table_dir: str, version: int | None = None,
                partition_by: tuple[str, ...] = ()) -> int:
    """Adds rows without any key check, as a new complete version (current rows + `df`)."""
    spark = df.sparkSession
    current = read_current(spark, table_dir)
    combined = df if current is None else current.unionByName(df, allowMissingColumns=True)
    return write_version(combined, table_dir, version, partition_by=partition_by)
