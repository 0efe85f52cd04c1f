"""Parquet tables that are replaced whole, safely, and read back.

A table path holds one folder for each published version (``_v000001_...``).  A write goes to
a staging folder of its own beside the table; once the data is written and, optionally,
audited, one rename moves it into the table as its next version.  Readers take the newest.
So readers see either the old or the new table, never a half-written one; a failed or killed
write leaves the table as it was; two writers never touch each other's files; and a job may
read a table and write its successor to the same path in one plan.

Several tables of one folder can be staged first and then published together with
:func:`publish`: their versions count once a release record beside them exists, which is written
last, so a stop at any point leaves all of them old or all of them new.

Folders start with an underscore, which Spark's file listing skips, so a plain
``spark.read.parquet(path)`` never mixes versions; use :func:`read_table`, or hand other
tools the folder that :func:`latest_version_path` names.  :func:`export_table` writes a plain
folder for them.  Plain Parquet folders written by other tools are read as they are.

Old versions are kept until :func:`prune_versions` removes those that the same run wrote.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PUBLISHED = "_PUBLISHED"
RELEASE = "_release_"
_VERSION = re.compile(r"^_v(\d{6,})(?:_([0-9a-f]+))?$")


class EmptyInputError(ValueError):
    """Raised when an input that must hold data rows has none."""


class TableUnreadableError(RuntimeError):
    """Raised when a path exists but holds no readable table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_contents(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, whether it is a folder) of everything at ``path``; nothing if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def _versions(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """(number, time, folder) of the published versions under ``path``, oldest first."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    path_of, out = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and (fs.exists(path_of(status.getPath(), PUBLISHED)) or fs.exists(path_of(p.getParent(), f"{RELEASE}{m.group(2)}"))):
            out.append((int(m.group(1)), int(status.getModificationTime()), status.getPath().getName()))
    return sorted(out)


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the live version (the newest published), or None when there is none."""
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1][2]}" if versions else None


def read_table(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read the live version of a table; fail when the path holds no readable table."""
    live = latest_version_path(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if live is not None:
        return reader.parquet(live)
    children = folder_contents(spark, path)
    if any(not n.startswith(("_", ".")) for n, _ in children):
        try:
            return reader.parquet(path)
        except Exception as exc:
            raise TableUnreadableError(f"table at {path} cannot be read: {exc}") from exc
    raise TableUnreadableError(f"{path} exists but holds no published table version")


def read_if_exists(
    spark: SparkSession, path: str, schema: str | T.StructType | None = None
) -> DataFrame | None:
    """The table at ``path``, or None when no version was ever published there (a first load).

    A missing path and one that holds nothing but attempts that never got published mean a
    first load.  Anything else that cannot be read, such as corrupt files, raises.
    """
    children = folder_contents(spark, path)
    unpublished = children and all(is_dir and _VERSION.match(name) for name, is_dir in children)
    if not path_exists(spark, path) or (unpublished and latest_version_path(spark, path) is None):
        return None
    df = read_table(spark, path, schema)
    try:
        df.schema  # resolving the schema reads the Parquet footers
    except Exception as exc:
        raise TableUnreadableError(f"table at {path} cannot be read: {exc}") from exc
    return df


@dataclass(frozen=True)
class Staged:
    """A table written and checked, but not published yet."""

    path: str
    folder: str
    data: DataFrame


def stage_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> Staged:
    """Write ``df`` beside the table at ``path`` and check it; the table stays as it is.

    ``check`` receives the staged table and may raise to refuse it.  A refused or failed
    write removes its own staging folder and nothing else.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    folder = f"{parent}/_staging_{name}_{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        # one shuffle by the partition columns, sized by adaptive execution (skewed values
        # split, small ones merged), so each folder gets a few well-sized files instead of
        # one file per task
        writer = df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by)
    staged = Staged(path.rstrip("/"), folder, df)
    try:
        writer.parquet(folder, compression="zstd")
        data = _read_written(spark, folder, staged)
        if check is not None:
            check(data)
    except BaseException:
        discard(spark, [staged])
        raise
    return Staged(staged.path, folder, data)


def discard(spark: SparkSession, staged: Iterable[Staged]) -> None:
    """Remove the staging folders of tables that will not be published."""
    for s in staged:
        fs, p = _fs(spark, s.folder)
        fs.delete(p, True)


def _move(spark: SparkSession, folder: str, path: str, version: str) -> str:
    """Move a staged folder into the table at ``path``, which may not exist yet.

    A new table appears with its first version inside, so a path without one never shows.
    """
    fs, table = _fs(spark, path)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = f"{path}/{version}"
    if not fs.exists(table):
        first = f"{path}_first_{uuid.uuid4().hex}"
        fs.mkdirs(path_of(first))
        fs.rename(path_of(folder), path_of(f"{first}/{version}"))
        if fs.rename(path_of(first), table) and fs.exists(path_of(target)):
            return target
        # another writer made the table meanwhile, and this one may have landed inside it
        inside = f"{path}/{first.rsplit('/', 1)[1]}/{version}"
        folder = inside if fs.exists(path_of(inside)) else f"{first}/{version}"
    if not fs.rename(path_of(folder), path_of(target)):
        raise OSError(f"cannot publish {folder} as {target}")
    return target


def _mark(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def publish(spark: SparkSession, staged: list[Staged]) -> list[DataFrame]:
    """Make each staged table the newest version of its path and return them read back.

    Everything is written and checked by now.  One table changes with the rename of its folder,
    several change with the record of their release.
    """
    parents = {s.path.rsplit("/", 1)[0] for s in staged}
    if len(parents) > 1:
        raise ValueError(f"tables published together must lie in one folder, not in {sorted(parents)}")
    release = uuid.uuid4().hex[:12]
    numbers = [max((v[0] for v in _versions(spark, s.path)), default=0) + 1 for s in staged]
    if len(staged) == 1:
        _mark(spark, f"{staged[0].folder}/{PUBLISHED}")
    targets = [_move(spark, s.folder, s.path, f"_v{number:06d}_{release}") for s, number in zip(staged, numbers)]
    if len(staged) > 1:
        _mark(spark, f"{parents.pop()}/{RELEASE}{release}")
    return [_read_written(spark, target, s) for target, s in zip(targets, staged)]


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return it read back.

    See :func:`stage_table` for ``check``; a refused table leaves the previous one live.
    """
    return publish(df.sparkSession, [stage_table(df, path, partition_by=partition_by, check=check)])[0]


def prune_versions(spark: SparkSession, path: str, keep: int, written: Iterable[str]) -> list[str]:
    """Remove versions in ``written``, folders that this run published, once ``keep`` newer ones exist.

    Other superseded versions belong to earlier runs; they stay, and their folders are returned.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    own = {f.rstrip("/").rsplit("/", 1)[1] for f in written}
    others = []
    for _, _, name in _versions(spark, path)[:-keep]:
        folder = f"{path.rstrip('/')}/{name}"
        if name in own:
            fs, p = _fs(spark, folder)
            fs.delete(p, True)
        else:
            others.append(folder)
    return others


def export_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a plain Parquet folder that any reader can open, and read it back.

    The folder appears complete.  An earlier export stays at ``path`` until the new one is
    written, and is then moved aside, to ``_replaced_...`` beside it, for its owner to remove.
    """
    spark = df.sparkSession
    fs, p = _fs(spark, path.rstrip("/"))
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged = stage_table(df, path, partition_by=partition_by)
    aside = None
    if fs.exists(p):
        aside = path_of(p.getParent(), f"_replaced_{p.getName()}_{uuid.uuid4().hex}")
        if not fs.rename(p, aside):
            raise OSError(f"cannot move the earlier export at {path} aside")
    if not fs.rename(path_of(staged.folder), p):
        if aside is not None:
            fs.rename(aside, p)
        raise OSError(f"cannot publish {staged.folder} as {path}")
    return _read_written(spark, path, staged)


def _read_written(spark: SparkSession, folder: str, staged: Staged) -> DataFrame:
    """Read a just-written folder; its schema is known, so no footer scan is needed.
    An empty table keeps its schema, partitioned or not.
    """
    return spark.read.schema(staged.data.schema).parquet(folder)


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`EmptyInputError` when it has no rows.

    The check is a ``limit(1)`` probe, so it reads only as much as it needs.
    """
    if df.isEmpty():
        raise EmptyInputError(f"{what} is empty: no data rows to load")
    return df
