"""A type 2 dimension stored so that a load rewrites only what it changes.

Closed versions never change, so each load adds those it closes as one more folder.  Current
versions lie in buckets by natural key, and only buckets with a changed or new member are
written again.  One release record names all folders, so readers see a load whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.config import CURRENT_FLAG, VALID_TO, DimensionSpec
from starforge.functions.scalars import ts_literal
from starforge.operators.keys import assign_keys
from starforge.operators.scd import (
    as_datetime, check_load_time, current_rows, decide_changes, open_versions, union_parts, version_columns,
)
from starforge.session import checkpoint_root
from starforge.sources.releases import Releases

BUCKET = "bucket"


class History:
    """The type 2 dimension ``name`` among the tables of ``store``.

    ``buckets`` is how many folders hold the current versions.  It stays as it was when the
    history began: about one for every few hundred megabytes of current versions.
    """

    def __init__(self, store: Releases, name: str, spec: DimensionSpec, buckets: int = 16):
        self.store, self.spec, self.buckets = store, spec, buckets
        self.closed, self.current = f"{name}_closed", f"{name}_current"
        self._schema = None

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            self._schema = self.store.read(self.closed).schema
        return self._schema

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.spec.natural_keys), F.lit(self.buckets)).cast("int")

    def _write_current(self, rows: DataFrame, buckets: list[int]) -> dict[int, str]:
        """Write current versions; returns the folder of each bucket, which is there also if empty."""
        folder = self.store.write(rows.withColumn(BUCKET, self._bucket()), self.current, BUCKET)
        fs, _ = self.store._path()
        for b in buckets:
            fs.mkdirs(self.store._path(folder, f"{BUCKET}={b}")[1])
        return {b: f"{folder}/{BUCKET}={b}" for b in buckets}

    def begin(self, existing: DataFrame) -> None:
        """Store an existing dimension as the start of the history."""
        cols = version_columns(self.spec)
        is_current = F.coalesce(F.col(CURRENT_FLAG), F.lit(False))
        closed = self.store.write(existing.where(~is_current).select(*cols), self.closed)
        folders = self._write_current(existing.where(is_current).select(*cols), [*range(self.buckets)])
        self.store.publish({self.closed: [closed], self.current: [*folders.values()]})

    def read(self) -> DataFrame:
        """All versions, closed and current."""
        return union_parts(self.store.read(self.closed, self.schema), self.store.read(self.current, self.schema))

    def merge(self, snapshot: DataFrame, load_ts) -> list[int]:
        """Load one snapshot (one row per natural key); returns the buckets that were rewritten.

        The rules are those of :func:`starforge.operators.scd.scd2_merge`, and so is the result.
        """
        spec, ts = self.spec, ts_literal(as_datetime(load_ts))
        keys, cols = spec.natural_keys, version_columns(spec)
        checkpoint_root(self.store.spark)
        top = check_load_time(self.read(), spec, load_ts)
        decided = decide_changes(snapshot, current_rows(self.store.read(self.current, self.schema)), spec).where(
            "changed OR NOT has_current").dropna(subset=keys).withColumn(BUCKET, self._bucket()).checkpoint()
        touched = sorted(r[0] for r in decided.select(BUCKET).distinct().collect())
        if not touched:
            return []
        tables = self.store.tables()
        place = {int(f.rsplit("=", 1)[1]): f for f in tables[self.current]}
        old = self.store.spark.read.schema(self.schema).parquet(*(f"{self.store.root}/{place[b]}" for b in touched))
        changed = decided.where("changed").select(*keys)
        closed = old.join(changed, keys, "left_semi").withColumns({VALID_TO: ts, CURRENT_FLAG: F.lit(False)})
        opened = open_versions(assign_keys(decided.select(*spec.attributes), keys, spec.surrogate_key, top), load_ts)
        kept = old.join(changed, keys, "left_anti")
        place.update(self._write_current(union_parts(kept.select(*cols), opened.select(*cols)), touched))
        added = self.store.write(closed.select(*cols), self.closed)
        self.store.publish({self.closed: [*tables[self.closed], added], self.current: [place[b] for b in sorted(place)]})
        return touched
