"""Document fingerprints that follow edits: paragraphs can be added and taken away."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.llm.texts import id_and_text

#: Sums modulo 2^64 of numbers hashed from whole paragraphs: equality.
EXACT = 8
#: Sums modulo 2^16 of signs hashed from the 8-byte strings inside paragraphs: likeness.
NEAR = 256
#: Bytes of text in a range of documents, and the most ranges.
RANGE, MOST_RANGES = 1 << 25, 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class MultisetHash:
    """The sum of the vectors of a multiset of paragraphs; blank ones have the zero vector.

    Sums don't depend on order, and ``+`` and ``-`` insert and delete paragraphs without the
    rest of the text. The part for likeness sums a sign per 8-byte string, so the distance of two
    fingerprints tells how many such strings only one of them has.
    """

    def __init__(self, exact: np.ndarray, near: np.ndarray):
        self.exact, self.near = exact, near

    @classmethod
    def of(cls, text: str) -> MultisetHash:
        data = text.encode("utf-8", "replace")
        exact = np.zeros(EXACT, np.uint64)
        seeds = np.array([xxhash.xxh3_64_intdigest(p) for p in data.split(b"\n") if p], np.uint64)
        for lane, offset in enumerate(np.arange(1, EXACT + 1, dtype=np.uint64) * _MIX[1]):
            mixed = (seeds ^ (seeds >> np.uint64(31))) * _MIX[0] + offset
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]
            exact[lane] = np.sum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)
        n = len(data) - 7
        if n <= 0:
            return cls(exact, np.zeros(NEAR, np.uint16))
        strings = np.empty(n, np.uint64)
        for o in range(min(8, n)):
            strings[o::8] = np.frombuffer(data, "<u8", (len(data) - o) // 8, o)
        breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
        if len(breaks):
            whole = np.ones(n + 8, bool)
            for o in range(8):
                whole[breaks - o] = False  # before the start this marks the spare end
            strings = strings[whole[:n]]
        strings ^= strings >> np.uint64(32)
        strings *= _MIX[0]
        strings ^= strings >> np.uint64(29)
        strings *= _MIX[1]
        counts = np.bincount((strings >> np.uint64(55)).view(np.int64), minlength=2 * NEAR)
        return cls(exact, (counts[:NEAR] - counts[NEAR:]).astype(np.uint16))

    def __add__(self, other: MultisetHash) -> MultisetHash:
        return MultisetHash(self.exact + other.exact, self.near + other.near)

    def __sub__(self, other: MultisetHash) -> MultisetHash:
        return MultisetHash(self.exact - other.exact, self.near - other.near)

    def likeness(self, other: MultisetHash) -> float:
        """About twice the strings shared by strings in all: 1 for equal texts, near 0 for unrelated ones."""
        size = lambda v: float(np.square(v.view(np.int16).astype(np.float64)).sum())
        total = size(self.near) + size(other.near)
        if not total:
            return float(np.array_equal(self.exact, other.exact))
        return min(1.0, max(0.0, 1 - size((self - other).near) / total))

    def hex(self) -> str:
        return self.exact.tobytes().hex() + self.near.tobytes().hex()


def replace_tail(text: str, own: MultisetHash, source: str) -> tuple[str, MultisetHash]:
    """``text`` with its last third replaced by as much of the start of ``source``, and the new fingerprint.

    Only the paragraphs from the cut on are hashed.
    """
    third = len(text) // 3
    cut = len(text) - third
    begin = text.rfind("\n", 0, cut) + 1
    changed = text[begin:cut] + source[:third]
    return text[:begin] + changed, own - MultisetHash.of(text[begin:]) + MultisetHash.of(changed)


def _in_ranges(texts: DataFrame) -> DataFrame:
    """Texts by descending id in ranges: ``range``, ``follows`` (0), ``doc_id``, ``text``.

    Each range ends with the document that comes next (``follows`` is 1), which for the last range
    is the first of all. Ranges are cut at quantiles of the ids, so they hold about as many
    documents each, and their number follows the size of the texts. The texts are shuffled once,
    a range to a task.
    """
    spark = texts.sparkSession
    whole = isinstance(texts.schema["doc_id"].dataType, T.IntegralType)
    place = F.col("doc_id") if whole else F.col("doc_id").cast("double")
    # Doubles are precise enough for the cuts; the order within a range follows the ids themselves.
    keyed = texts.withColumn("place", place).withColumn("key", F.least(F.coalesce(-place.cast("double"), F.lit(1e300)), F.lit(1e300)))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = min(max(spark.sparkContext.defaultParallelism, size // RANGE), MOST_RANGES)
    cuts = keyed.agg(F.percentile_approx("key", [i / n for i in range(1, n)], 100 * n)).first()[0] if n > 1 else None
    splits = [float("-inf"), *sorted(set(cuts or [])), float("inf")]
    ranged = (Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(keyed) if len(splits) > 2
              else keyed.withColumn("range", F.lit(0.0))).withColumn("range", F.col("range").cast("int"))
    firsts = ranged.groupBy("range").agg(F.max("place").alias("place")).orderBy("range").collect()
    heads = spark.createDataFrame([(r["place"], firsts[i - 1]["range"]) for i, r in enumerate(firsts)],  # a row for each range
                                  T.StructType([T.StructField("head", ranged.schema["place"].dataType), T.StructField("before", T.IntegerType())]))
    places = F.array_compact(F.array(F.struct(F.col("range"), F.lit(0).alias("follows")),
                                     F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("range"), F.lit(1).alias("follows")))))
    return (ranged.join(F.broadcast(heads), F.col("place").eqNullSafe(F.col("head")), "left")
            .select(F.explode(places).alias("p"), "place", "doc_id", "text").select("p.range", "p.follows", "place", "doc_id", "text")
            .repartitionById(len(splits) - 1, "range")
            .sortWithinPartitions("range", "follows", F.desc_nulls_last("place"), "text").drop("place"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited text, made from it and the next document.

    The next document is the one with the next smaller numeric id, for the last one the first. The
    edited text has the last third of the characters replaced, see ``replace_tail``; its
    fingerprint comes from the document's by deleting and inserting paragraphs.

    Returns ``doc_id``, ``n_chars``, ``edited`` (text), ``fingerprint``, ``edited_fingerprint``
    (hexadecimal), ``near_edited`` and ``near_next`` (likeness, 0 to 1). Null texts are empty. Rows
    that share an id follow each other by text; rows without an id come last.
    """
    texts = id_and_text(docs, id_col, text_col)
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last document read: its range, id, text and fingerprint
        for batch in batches:
            rows = []
            for place, follows, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own = MultisetHash.of(text)
                if waiting and waiting[0] == place:
                    _, last_id, last_text, last = waiting
                    new_text, new = replace_tail(last_text, last, text)
                    rows.append((last_id, len(last_text), new_text, last.hex(), new.hex(), last.likeness(new), last.likeness(own)))
                waiting = None if follows else (place, doc_id, text, own)
            columns = zip(*rows) if rows else [()] * len(names)
            id_type = batch.schema.field(2).type
            yield pa.RecordBatch.from_arrays([pa.array(c, k or id_type) for c, k in zip(columns, kinds)], names)

    return _in_ranges(texts).mapInArrow(
        edited, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_chars long, edited string, "
                "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
