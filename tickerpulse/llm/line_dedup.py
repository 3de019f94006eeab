"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import ASCII_SPACE, id_and_text, lower_ascii
from tickerpulse.sources.store import TableStore


def line_key(line: Column) -> Column:
    """What makes two lines the same: outer white space and the case of A-Z don't count."""
    return lower_ascii(F.btrim(line, F.lit(ASCII_SPACE)))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop every line found in ``min_docs`` documents or more, except in its first document.

    Lines are exploded and hashed to 128 bits, and the distinct documents per hash are
    counted with partial aggregation, so a line that half the corpus carries costs each task
    one row. Only hashes and positions are shuffled for that; the texts move once, to meet
    the positions they lose.

    Returns ``doc_id``, ``text`` (the lines left, joined by newlines), ``n_lines`` (before
    dropping) and ``n_dropped``. A null or empty text is one empty line. The first document
    is the one with the smallest id, which keeps all its copies of the line. Keys under
    ``min_chars`` code points are never dropped. Rows that share an id are one document; rows
    without an id keep all their lines and don't count as documents.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    keyed = (lines.withColumn("key", line_key(F.col("line")))
             .where((F.char_length("key") >= min_chars) & F.col("doc_id").isNotNull())
             .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), "key").alias("h2")))
    store = TableStore(docs.sparkSession)
    keyed = store.save(keyed, "line_hashes")  # read twice below
    shared = (keyed.select("h1", "h2", "doc_id").distinct()
              .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    # As a table of its own, the join can split the partition of a line that very many documents have.
    shared = store.save(shared, "shared_lines")
    dropped = (keyed.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("first_doc"))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("dropped")))
    # Split once per text: an expression inside the transform would split again for each line.
    joined = (texts.join(dropped.hint("shuffle_hash"), ["doc_id", "text_hash"], "left")
              .withColumn("lines", F.split("text", "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
