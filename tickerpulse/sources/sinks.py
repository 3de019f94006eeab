"""Writers for plain-text outputs.

``write_tsv`` emits one tab-separated line per row with no header and no quoting;
NULL is written ``None`` and numbers in Python's shortest round-trip form, the
form the downstream readers of these files expect. Formatting runs per Arrow
batch inside each task; row order follows the partitions, so an ordered input
gives ordered part files.

``write_feeds`` writes raw tables in the form in which the feeds deliver them, for
tools that need such files. Read back, every value is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.sources.raw import CSV_FORMAT, JSON_TIME, PRICE_FILE_SCHEMA, RawTables


def _make_line_formatter(columns: list[str], integral: set[str]):
    # Built inside a function so workers receive the code and need no installed package.
    def to_lines(batches):
        import pandas as pd

        def fmt(value, whole):
            if value is None:
                return "None"
            if hasattr(value, "item"):
                value = value.item()
            if whole:
                return str(int(value))
            if isinstance(value, float):
                return repr(value)
            return str(value)

        flags = [c in integral for c in columns]
        for batch in batches:
            records = batch[columns].astype(object).where(batch[columns].notna(), None)
            lines = ["\t".join(fmt(v, w) for v, w in zip(row, flags))
                     for row in records.itertuples(index=False)]
            yield pd.DataFrame({"value": lines}, dtype=object)

    return to_lines


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: fields joined by tabs, NULL as ``None``."""
    integral = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))}
    return df.mapInPandas(_make_line_formatter(df.columns, integral), "value string")


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text lines under ``path`` (replacing it)."""
    tsv_lines(df).write.mode("overwrite").text(path)


def write_word_scores(scores: DataFrame, path: str) -> None:
    """One folder per polarity under ``path``, each holding its words by score descending.

    Part files are ranges of scores, in order of their names, so many tasks share the words."""
    (scores.repartitionByRange("polarity", F.desc("score"), "word").sortWithinPartitions("polarity", F.desc("score"), "word")
     .write.mode("overwrite").partitionBy("polarity").csv(path, header=True))


def write_price_files(prices: DataFrame, folder: str) -> int:
    """Write one CSV file per ``file_name``, named so, and return how many there are.

    A file is written by one task, which replaces what an earlier attempt left. ``folder`` is one
    that all executors reach.
    """
    text = lambda c: F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
    lines = prices.select("file_name", F.concat_ws(",", *map(text, PRICE_FILE_SCHEMA.names)).alias("line"))
    header = ",".join(PRICE_FILE_SCHEMA.names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for name, own in groupby(rows, itemgetter(0)):
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(f"{header}\n".encode())
                for _, line in own:
                    out.write(f"{line}\n".encode())
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["file_name"])

    return lines.repartition("file_name").sortWithinPartitions("file_name").mapInArrow(write, "file_name string").count()


def write_feeds(raw: RawTables, folder: str) -> dict[str, str]:
    """Write the raw tables as the files they come from and return each table's place.

    Headlines and companies are CSV files with a header, prices one such file per company, reviews
    and plays JSON objects, one a line.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in ("headlines", "companies", "prices", "reviews", "plays")}
    for name in ("headlines", "companies"):
        raw.table(name).write.mode("overwrite").options(header=True, **CSV_FORMAT).csv(paths[name])
    for name in ("reviews", "plays"):
        raw.table(name).write.mode("overwrite").json(paths[name], timestampFormat=JSON_TIME)
    if not write_price_files(raw.prices(), paths["prices"]):
        raw.prices().select(*PRICE_FILE_SCHEMA.names).write.mode("overwrite").csv(paths["prices"])
    return paths
