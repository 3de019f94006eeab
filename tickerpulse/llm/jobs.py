"""The operators applied to the tables of a data folder.

Each job is ``job(spark, data_dir) -> DataFrame`` over whole tables. Where an operator returns
texts, spans or files, the job reports digests of them, one row per document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import (
    bpe, decontaminate, fingerprints, line_dedup, mixing, phrases, repeats, secret_scan, simhash, token_counts,
    token_records, toxicity,
)

#: Weights of the documents' tree: running text before tables, English before other languages.
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"prose": 4.0, "tables": 1.0}, "lang": {"en": 3.0}}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add ``domain``: ``tables`` for texts with cells between bars, else ``prose``."""
    return docs.withColumn("domain", F.when(F.contains("text", F.lit(" | ")), "tables").otherwise("prose"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines that two or more documents share go from all but the first."""
    out = line_dedup.dedup_lines(documents(spark, data_dir))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, where they are, and how many look live or copied."""
    docs = documents(spark, data_dir)
    found = secret_scan.scan_secrets(docs)
    label = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    certain = F.col("kind").isin(*secret_scan.CERTAIN)
    item = F.struct("start", "rank", "end", label.alias("label"))
    spans = lambda items: F.array_join(F.transform(F.array_sort(items), lambda s: s["label"]), ",")
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    by_doc = found.groupBy("doc_id").agg(
        *counts, F.collect_list(F.when(certain, item)).alias("base"), F.collect_list(item).alias("every"),
        F.count_if(F.col("verdict") == "live").alias("n_live"), F.count_if(F.col("verdict") == "copied").alias("n_copied"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    ids = docs.select("doc_id").alias("d")
    return (ids.join(by_doc.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", zero("n_assign"), zero("n_access"), zero("n_hex"),
                    F.sha2(F.coalesce(spans(F.col("base")), F.lit("")), 256).alias("base_sha256"),
                    F.coalesce(spans(F.col("every")), F.lit("")).alias("spans"),
                    zero("n_opaque"), zero("n_live"), zero("n_copied")))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a corpus half the size that follows the target weights."""
    docs = with_domain(documents(spark, data_dir))
    out = mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, budget=0.5, max_epochs=4, seed=42)
    return out.select("doc_id", *MIX_LEVELS, mixing.word_count(F.col("text")).alias("n_words"), "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its near-duplicate group."""
    out = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, distance=3)
    return out.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold runs of ten words of the benchmark, and how many of their words that covers."""
    out = decontaminate.find_benchmark_items(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    out = fingerprints.fingerprint_edits(documents(spark, data_dir))
    return out.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                      "edited_fingerprint", "near_edited", "near_next")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token-id records, read them back, and describe what was read."""
    return describe_records(token_records.write_records(
        documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2))


def describe_records(index: DataFrame) -> DataFrame:
    """Place, number and checksum of each document's ids, from the record files that ``index`` names."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, f"<u{w}") for x, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(len, ids), pa.int64()),
                 pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_records.read_records(index).mapInArrow(
        described, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document, decode it again, and report digests of both."""
    out = bpe.encode_texts(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return out.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and tokens of each document under a unigram tokenizer."""
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(documents(spark, data_dir), vocabulary)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the phrases whose words most belong together."""
    return phrases.collocations(documents(spark, data_dir), least=30, top=2000)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels; the rest is held out for checks."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    out = toxicity.score_toxicity(documents(spark, data_dir), labels)
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when all strings of 400 bytes that occur more than once are removed."""
    out = repeats.remove_repeats(documents(spark, data_dir), length=400, keep_first=False)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return out.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
