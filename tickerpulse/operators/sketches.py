"""Approximate aggregates with memory fixed by their error bounds, not by the data.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* per-key counts and heavy hitters: a count-min sketch kept as a Spark table of
  (row, cell, count), built with one partially aggregated group-by;
* heavy hitters in one pass: Misra-Gries summaries, one for each task, added up;
* quantiles: KLL sketches, merged across tasks.

Count-min sizing: a row of width ``w = ceil(f / eps)`` overestimates a key by
more than ``eps * N`` with probability at most ``1 / f`` (Markov), so ``d`` rows
fail together with probability ``f ** -d``; ``d`` is chosen so that this, summed
over every key that may be asked about, stays under ``delta``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.sources.store import TableStore


@dataclass(frozen=True)
class CountMinShape:
    width: int
    depth: int
    seed: int = 17

    @staticmethod
    def for_bounds(eps: float, delta: float, keys: int, width_factor: float = math.e,
                   seed: int = 17) -> "CountMinShape":
        """Width and depth giving error <= eps * N for every one of ``keys`` keys at once,
        with probability at least 1 - delta."""
        width = math.ceil(width_factor / eps)
        depth = max(1, math.ceil(math.log(max(keys, 1) / delta) / math.log(width_factor)))
        return CountMinShape(width, depth, seed)

    def cells(self, key: Column) -> Column:
        """Array of (row, cell) positions of ``key``, one per sketch row."""
        return F.array(*[F.struct(F.lit(i).alias("row"),
                                  F.pmod(F.xxhash64(key, F.lit(self.seed + i)),
                                         F.lit(self.width)).alias("cell"))
                         for i in range(self.depth)])


def count_min_sketch(items: DataFrame, key: str, shape: CountMinShape) -> DataFrame:
    """The sketch of ``key`` over all rows of ``items``: row, cell, count (non-zero cells)."""
    positions = items.select(F.explode(shape.cells(F.col(key))).alias("_c"))
    return positions.groupBy(F.col("_c.row").alias("row"), F.col("_c.cell").alias("cell")).agg(
        F.count("*").alias("count"))


def sketch_estimates(keys: DataFrame, key: str, sketch: DataFrame, shape: CountMinShape) -> DataFrame:
    """Distinct ``key`` values with n_est, the smallest of their cells' counts."""
    pos = keys.select(key).distinct().select(key, F.explode(shape.cells(F.col(key))).alias("_c"))
    flat = pos.select(key, F.col("_c.row").alias("row"), F.col("_c.cell").alias("cell"))
    joined = flat.join(sketch, ["row", "cell"], "left")
    return joined.groupBy(key).agg(F.min(F.coalesce("count", F.lit(0))).cast("double").alias("n_est"))


def sketch_heavy_hitters(items: DataFrame, key: str, sketch: DataFrame, shape: CountMinShape,
                         more_than: float) -> DataFrame:
    """Keys whose estimate exceeds ``more_than``, with the estimate.

    A key's estimate exceeds the threshold only if its cell in every row does, so
    items pass one broadcast semi-join per row against that row's heavy cells. A
    row's heavy cells number at most min(width, N / more_than), which bounds every
    broadcast. Survivors are reduced to distinct keys before they are estimated.
    """
    survivors = items.select(key, shape.cells(F.col(key)).alias("_c"))
    for i in range(shape.depth):
        heavy = sketch.where((F.col("row") == i) & (F.col("count") > more_than)).select(
            F.col("cell").alias(f"_h{i}"))
        survivors = survivors.join(F.broadcast(heavy), F.col("_c")[i]["cell"] == F.col(f"_h{i}"),
                                   "left_semi")
    candidates = survivors.select(key).distinct()
    est = sketch_estimates(candidates, key, sketch, shape)
    return est.where(F.col("n_est") > more_than)


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row n_est: HyperLogLog++ estimate of the distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("n_est"))


def approx_quantiles(df: DataFrame, by: str, value: str, quantiles: dict[str, float],
                     k: int = 1000) -> DataFrame:
    """Per ``by``: exact n and KLL-sketch quantiles of ``value`` (NULLs ignored)."""
    present = df.where(F.col(value).isNotNull())
    grouped = present.groupBy(by).agg(F.count("*").alias("n"),
                                      F.kll_sketch_agg_double(value, k).alias("_s"))
    return grouped.select(by, "n", *[F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(name)
                                     for name, q in quantiles.items()])


def summarize_keys(batches: Iterator[pa.Array], counters: int) -> tuple[pa.Table, int]:
    """``key`` and ``count`` of the common keys, and by how much each count may be too low.

    When there are too many counts, the largest one beyond the first ``counters`` is taken from all. That
    takes it from more than ``counters`` keys at once, so all that any key loses is under a share of
    ``1 / counters`` of the rows. Null keys don't count.
    """
    held, lost = pa.table({"key": pa.array([], pa.string()), "count": pa.array([], pa.int64())}), 0
    for keys in batches:
        new = keys.drop_null().value_counts()
        more = pa.table({"key": new.field("values").cast(pa.string()), "count": new.field("counts")})
        held = pa.concat_tables([held, more]).group_by("key").aggregate([("count", "sum")]).rename_columns(["key", "count"])
        if held.num_rows > 4 * counters:
            taken = held["count"].take(pc.top_k_unstable(held["count"], counters + 1))[counters].as_py()
            held = held.set_column(1, "count", pc.subtract(held["count"], taken))
            held, lost = held.filter(pc.greater(held["count"], 0)), lost + taken
    return held, lost


def frequent_keys(items: DataFrame, key: str, eps: float, more_than: int, store: TableStore) -> DataFrame:
    """Text keys on more than ``more_than`` rows, with ``n_est``: their rows and at most ``eps`` of all rows more.

    Each task sends a bounded number of counts, whatever the number of different keys. No key on more than
    ``more_than`` rows is missed. Where the error itself is larger than that, every key is returned.
    """
    counters = math.ceil(1 / eps)

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, lost = summarize_keys((batch.column(0) for batch in batches), counters)
        yield from held.to_batches()
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([lost], pa.int64())], ["key", "count"])

    sums = store.save(items.select(key).mapInArrow(summarized, "key string, count long").groupBy("key").agg(F.sum("count").alias("count")),
                      "common_keys")
    lost = sums.where("key is null").select("count").first()
    lost = lost[0] if lost else 0
    counts = sums.where("key is not null").select(F.col("key").alias(key), "count")
    if lost > more_than:
        counts = items.where(F.col(key).isNotNull()).select(key).distinct().join(counts, key, "left")
    estimate = (F.coalesce("count", F.lit(0)) + lost).cast("double")
    return counts.select(key, estimate.alias("n_est")).where(F.col("n_est") > more_than)
