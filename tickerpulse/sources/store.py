"""Where jobs keep the tables they derive.

Derived tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``. Writing a stage to it cuts the lineage, so a lost
executor costs a re-read of the stage rather than a recomputation from the
raw feeds, and later stages and sessions can read it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return root.rstrip("/")


class TableStore:
    """A folder of Parquet tables written with overwrite semantics.

    ``namespace`` separates independent runs; by default each store gets a fresh
    one, so a lazily evaluated result of one run never sees another run's files.
    Give a fixed namespace for tables that must outlive the run (a table that a
    later session reloads, or one that a monthly merge keeps up to date).
    """

    def __init__(self, spark: SparkSession, namespace: str | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = (root or shared_root(spark)).rstrip("/")
        self.namespace = namespace or f"run-{uuid.uuid4().hex}"
        self.base = f"{self.root}/tickerpulse/{self.namespace}"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
             options: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing any earlier copy) and read it back."""
        path = self.path(name)
        writer = df.write.mode("overwrite").options(**options or {})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _file(self, name: str):
        """The file system and its path of an entry."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def exists(self, name: str) -> bool:
        fs, path = self._file(name)
        return fs.exists(path)

    def children(self, name: str) -> list[str]:
        """Names of the entries directly under table folder ``name`` (empty when absent)."""
        fs, path = self._file(name)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def write_text(self, name: str, text: str) -> None:
        """Write a small file, which appears only when it is complete."""
        fs, unfinished = self._file(f"{name}.unfinished")
        out = fs.create(unfinished, True)
        out.write(bytearray(text.encode()))
        out.close()
        if not fs.rename(unfinished, self._file(name)[1]):
            raise FileExistsError(self.path(name))

    def read_text(self, name: str) -> str:
        fs, path = self._file(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, name: str) -> None:
        """Remove an entry that the caller has written in this run."""
        fs, path = self._file(name)
        fs.delete(path, True)
