"""Column helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns ``doc_id`` and ``text``; a missing text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    all_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list[str]], list[pa.Array]]], fields: str,
              id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Compute columns from each text where it lies, without a shuffle.

    ``prepare`` runs once per task and returns the function that turns a list of texts into the
    columns that ``fields`` declares. The result has ``doc_id``, these columns and those of ``docs``
    that ``carry`` names, so that a filter on the new columns needs no join.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
                        *[F.col(c) for c in carry])
    carried = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[2:]]
    names = [f.split()[0] for f in re.split(r",\s*(?![^<]*>)", fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1).to_pylist()), *batch.columns[2:]],
                                             ["doc_id", *names, *carry])

    return texts.mapInArrow(run, ", ".join([f"doc_id {texts.schema['doc_id'].dataType.simpleString()}", fields, *carried]))
