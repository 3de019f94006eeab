"""A stored table in parts, of which an update writes only those that change.

Each update writes its parts under a version of its own and then a manifest, a small file that says
which version holds each part. Readers follow the latest manifest, so they see an update as a whole
or not at all, and a failed one leaves nothing but unused files.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.sources.store import TableStore

PART = "in_part"


class PartedTable:
    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store, self.name, self.schema = store, name, schema
        self._written: set[int] = set()  # versions of this object, the only ones it may remove

    def versions(self) -> list[int]:
        return sorted(int(c[2:]) for c in self.store.children(f"{self.name}/manifests") if c.startswith("v=") and c[2:].isdigit())

    def _manifest(self, version: int) -> dict[str, int]:
        return json.loads(self.store.read_text(f"{self.name}/manifests/v={version}"))

    def manifest(self) -> dict[str, int]:
        """The version that holds each part."""
        versions = self.versions()
        return self._manifest(versions[-1]) if versions else {}

    def current(self, spark: SparkSession | None = None, parts: list[str] | None = None) -> DataFrame:
        """The table, or only some of its parts, read by ``spark`` or else the store's session."""
        spark = spark or self.store.spark
        held = self.manifest()
        paths = [self.store.path(f"{self.name}/data/v={v}/{PART}={p}") for p, v in held.items() if parts is None or p in parts]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, parts: list[str], version: int | None = None) -> None:
        """Put ``rows``, whose part the column ``in_part`` names, in the place of ``parts``; the others stay.

        A part without rows is removed. Part names are dates or numbers, which folders can be named by.
        """
        earlier = self.versions()
        version = version if version is not None else (earlier[-1] + 1 if earlier else 0)
        held = self.manifest()
        data = f"{self.name}/data/v={version}"
        rows.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(self.store.path(data))
        new = {c.split("=", 1)[1]: version for c in self.store.children(data) if c.startswith(f"{PART}=")}
        self._written.add(version)
        self.store.write_text(f"{self.name}/manifests/v={version}", json.dumps({p: v for p, v in held.items() if p not in parts} | new))
        self._remove_unused(version)

    def _remove_unused(self, version: int) -> None:
        """Remove versions that neither the latest manifest nor the one before it needs."""
        needed = {v for m in self.versions()[-2:] for v in self._manifest(m).values()}
        for old in [v for v in self._written if v != version and v not in needed]:
            self.store.remove(f"{self.name}/data/v={old}")
            self._written.discard(old)


class KeyedTable(PartedTable):
    """A table with one row per key, dealt to parts by the keys' hash."""

    def __init__(self, store: TableStore, name: str, keys: list[str], schema: T.StructType, parts: int = 32):
        super().__init__(store, name, schema)
        self.keys, self.parts = keys, parts

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``batch``, for use in ``foreachBatch``.

        A batch that comes again after a restart is passed over if it was applied in full.
        """
        if batch_id in self.versions():
            return
        part = F.pmod(F.hash(*self.keys), F.lit(self.parts)).cast("string").alias(PART)
        updates = batch.select(*self.schema.names, part).persist()
        changed = [r[0] for r in updates.select(PART).distinct().collect()]
        if changed:
            new = updates.select(*[F.col(k).alias(f"new_{k}") for k in self.keys])
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in self.keys])
            kept = self.current(batch.sparkSession, changed).join(new, same, "left_anti").select(*self.schema.names, part)
            self.replace(kept.unionByName(updates), changed, batch_id)
        updates.unpersist()
