"""Several tables published as one release of plain Parquet folders.

Every write goes to a new folder.  A release is a small record that names the folders of each
table, and publishing one means moving that record into place: readers see all tables of the
old release or all of the new one.  A table may consist of several folders, so a load that
changes little adds or replaces a few of them and names the others again.

Any Parquet reader can open the folders that :meth:`Releases.folders` names.  Loads of one
warehouse are expected to run one after the other; of two that overlap, the later release counts.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.sources.tables import folder_contents

RECORDS = "_releases"


class Releases:
    """The releases under ``root``, and what this run has written there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: dict[str, DataFrame] = {}

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *names]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _records(self) -> list[str]:
        """Names of the release records, oldest first."""
        return sorted(n for n, _ in folder_contents(self.spark, f"{self.root}/{RECORDS}") if n.endswith(".json"))

    def _load(self, record: str) -> dict[str, list[str]]:
        fs, path = self._path(RECORDS, record)
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def tables(self) -> dict[str, list[str]]:
        """The folders of each table in the newest release, relative to ``root``; empty before the first."""
        records = self._records()
        return self._load(records[-1]) if records else {}

    def folders(self, table: str) -> list[str]:
        """Full paths of a published table's folders."""
        return [f"{self.root}/{f}" for f in self.tables()[table]]

    def read(self, table: str, schema=None) -> DataFrame:
        """A table of the newest release."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*self.folders(table))

    def write(self, df: DataFrame, table: str, partition_by: str | None = None) -> str:
        """Write rows to a new folder of ``table`` and return its name; nothing is published yet."""
        name = f"{table}/{uuid.uuid4().hex}"
        self._written[name] = df  # from here on the folder is this run's own, also if the write fails
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/{name}")
        return name

    def written(self, name: str) -> DataFrame:
        """The rows of a folder that this run wrote."""
        return self.spark.read.schema(self._written[name].schema).parquet(f"{self.root}/{name}")

    def publish(self, tables: dict[str, list[str]]) -> None:
        """Make these folders the tables of the newest release; tables not named stay as they are."""
        records = self._records()
        number = int(records[-1].split("-")[0]) + 1 if records else 1
        fs, target = self._path(RECORDS, f"{number:08d}-{uuid.uuid4().hex}.json")
        _, draft = self._path(RECORDS, f"{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps({**self.tables(), **tables}, indent=1).encode()))
        out.close()
        if not fs.rename(draft, target):
            raise OSError(f"cannot publish {target}")

    def drop(self, name: str) -> None:
        """Remove a folder that this run wrote and no release names."""
        if name not in self._written:
            raise ValueError(f"{name} was not written by this run")
        fs, path = self._path(name)
        fs.delete(path, True)
        del self._written[name]

    def prune(self, keep: int = 1) -> list[str]:
        """Remove folders that this run wrote and none of the newest ``keep`` releases names.

        Those of earlier runs are left to their owner; their names are returned.
        """
        if keep < 1:
            raise ValueError("keep must be at least 1")
        records = self._records()
        named = {"/".join(f.split("/")[:2]) for r in records[-keep:] for folders in self._load(r).values() for f in folders}
        tables = {t for r in records for t in self._load(r)}
        stored = {f"{t}/{n}" for t in tables for n, is_dir in folder_contents(self.spark, f"{self.root}/{t}") if is_dir}
        for name in [n for n in self._written if n not in named]:
            self.drop(name)
            stored.discard(name)
        return sorted(stored - named)
