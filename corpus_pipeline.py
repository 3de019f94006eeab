"""From raw documents to token files, in five stages.

Each stage is a function of (spark, docs, data_dir) over all that the stage before it kept. Its
result is written as Parquet in the shared folder and read again, so a lost executor costs no
earlier stage, and any stage can be looked at or repeated by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm import decontaminate, jobs, mixing, simhash, token_records, toxicity
from tickerpulse.sources.store import TableStore

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.score_toxicity(docs, labels, carry=COLUMNS[1:]).where(F.col("score") < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose fingerprints of three-word shingles are linked by 3 bits or fewer, keep the first.

    The first has the smallest id. Each row has a number of its own, so exactly one stays of each
    group, also where rows share an id; one without an id stays only if nobody in its group has one.
    """
    numbered = TableStore(spark).save(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "text"), shingle_words=3, distance=3, id_col="place")
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id._row").alias("_first"))
    return numbered.join(firsts.hint("shuffle_hash"), F.col("_row") == F.col("_first"), "left_semi").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that share ten words in a row, or a whole shorter item, with the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_items(docs, benchmark, carry=COLUMNS[1:])
    return found.where(F.size("hits") == 0).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shift the corpus towards its target weights at nine tenths of its size, no document twice."""
    mixed = mixing.mix(jobs.with_domain(docs), jobs.MIX_LEVELS, jobs.MIX_WEIGHTS, budget=0.9, max_epochs=1, seed=42)
    return mixed.where(F.col("copies") > 0).select(*COLUMNS)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id records and return their index."""
    return token_records.write_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, store = jobs.documents(spark, data_dir), TableStore(spark)
    for i, (_, stage) in enumerate(STAGES):
        docs = store.save(stage(spark, docs, data_dir), f"stage_{i}")
    return docs
