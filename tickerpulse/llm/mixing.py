"""Selecting documents so that the corpus matches target weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.texts import ASCII_SPACE
from tickerpulse.sources.store import TableStore

#: Bits of a document's shuffled position that each counting step resolves.
STEP_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(ASCII_SPACE))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    own = weights.get(level, {})
    return reduce(lambda rest, kv: F.when(F.col(level) == kv[0], float(kv[1])).otherwise(rest),
                  own.items(), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """Share ``budget`` x (all tokens) among the leaves of the tree that ``levels`` spell out.

    ``leaves`` has the level columns and ``tokens``. From the root down, each node's budget is
    split among its children by weight, none getting more than its subtree can supply in
    ``max_epochs``. What a child can't supply goes to its siblings; only when they are
    exhausted too does it count as the parent's shortage, which the parent's siblings take up.
    Adds ``budget`` to the leaves.
    """
    total = leaves.agg((F.coalesce(F.sum("tokens"), F.lit(0)) * float(budget)).alias("budget"))
    parents, parent_keys = total, []
    for depth, level in enumerate(levels):
        keys = levels[:depth + 1]
        nodes = (leaves.groupBy(*keys).agg((F.sum("tokens") * float(max_epochs)).alias("cap"))
                 .withColumn("weight", _weight(level, weights)).where(F.col("weight") > 0))
        nodes = nodes.join(parents, parent_keys) if parent_keys else nodes.join(F.broadcast(parents))
        siblings = Window.partitionBy(*parent_keys) if parent_keys else Window.partitionBy(F.lit(0))
        by_need = siblings.orderBy(F.col("cap") / F.col("weight"), level)
        # If all before a child are exhausted, what one unit of weight gets from the rest. It rises
        # while children are exhausted and falls after, so its highest value is the true one.
        before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("per_weight", (F.col("budget") - before) / weight_left)
        parents = nodes.select(*keys, F.least("cap", F.col("weight") * F.max("per_weight").over(siblings)).alias("budget"))
        parent_keys = keys
    return leaves.join(parents, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def _boundary(sums: DataFrame, levels: list[str], part: str) -> DataFrame:
    """Per leaf, the part of the shuffled order in which the running token sum passes ``rest``."""
    order = Window.partitionBy(*levels).orderBy(part)
    upto = F.sum("tokens").over(order)
    return (sums.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("tokens"))
            .where((F.col("before") <= F.col("rest")) & (F.col("upto") > F.col("rest")))
            .select(*levels, F.col(part).alias(f"{part}_end"), (F.col("rest") - F.col("before")).alias("rest")))


def mix(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float = 0.5,
        max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``copies``, how often each document enters a corpus that follows target weights.

    ``levels`` name the columns of the tree, root first (domain, language, source); ``weights``
    gives the weight of a value among its siblings, by level, 1 where it says nothing. The
    corpus has ``budget`` times the words of ``docs``, shared as in ``leaf_budgets``. A leaf
    takes whole epochs while its budget covers them, then a prefix of one more epoch in seeded
    random order. The document that passes the budget is in if at least half of it fits.

    The end of the prefix is found by counting words per slice of the random order, then
    within the slice that holds the end, so no task ever sees all documents of a leaf. The
    documents themselves are not shuffled: they meet one row per leaf.

    A missing level value is a value of its own, ``unknown``. Null texts have no words; they
    come along where the prefix passes them. Rows that share an id get the same ``copies``.
    Columns of ``docs`` called ``copies`` are replaced, all others kept.
    """
    store = TableStore(docs.sparkSession)
    names = [f"_level{i}" for i in range(len(levels))]
    named_weights = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(n) for c, n in zip(levels, names)]
    words = store.save(docs.select(F.col(id_col).alias("_id"), *keys, word_count(F.col(text_col)).alias("tokens")), "words")
    leaves = words.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    plan = store.save(leaf_budgets(leaves, names, named_weights, budget, max_epochs)
                      .withColumn("epochs", epochs.cast("int"))
                      .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
                      .select(*names, "epochs", "rest"), "leaf_budgets")
    place = _places(F.col("epochs"), F.col("_id"), seed)
    placed = words.join(plan, names).where(F.col("rest") > 0).select(*names, "_id", "tokens", "rest", *place)
    first = store.save(_boundary(placed.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("tokens")),
                                 names, "slice"), "first_cut")
    inner = placed.drop("rest").join(first, names).where(F.col("slice") == F.col("slice_end"))
    second = store.save(_boundary(inner.groupBy(*names, "rest", "part").agg(F.sum("tokens").alias("tokens")),
                                  names, "part"), "second_cut")
    last = inner.drop("rest").join(second, names).where(F.col("part") == F.col("part_end"))
    order = Window.partitionBy(*names).orderBy("place", "_id").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
            .where(F.col("before") + F.col("tokens") / 2 <= F.col("rest"))
            .groupBy(*names).agg(F.max(F.struct("place", "_id")).alias("end")))
    cuts = store.save(plan.join(first.drop("rest"), names, "left").join(second.drop("rest"), names, "left")
                      .join(ends, names, "left")
                      .select(*names, F.struct("epochs", "rest", "slice_end", "part_end", "end").alias("_cut")), "cuts")
    slice_, part, place = _places(F.col("_cut.epochs"), F.col(id_col), seed)
    within = F.struct(place, F.col(id_col).alias("_id")) <= F.col("_cut.end")
    taken = F.when(F.col("_cut.rest") <= 0, False).when(
        slice_ != F.col("_cut.slice_end"), slice_ < F.col("_cut.slice_end")).when(
        part != F.col("_cut.part_end"), part < F.col("_cut.part_end")).otherwise(F.coalesce(within, F.lit(False)))
    kept = [c for c in docs.columns if c != "copies"]
    return (docs.select(*kept, *keys).join(cuts, names)
            .select(*kept, (F.col("_cut.epochs") + taken.cast("int")).alias("copies")))


def _places(epoch: Column, doc_id: Column, seed: int) -> list[Column]:
    """A document's place in the random order of an epoch, and the leading bits of it."""
    place = F.xxhash64(F.lit(seed), epoch, doc_id)
    mask = (1 << STEP_BITS) - 1
    return [F.shiftrightunsigned(place, 64 - STEP_BITS).alias("slice"),
            F.shiftrightunsigned(place, 64 - 2 * STEP_BITS).bitwiseAND(F.lit(mask)).alias("part"), place.alias("place")]
