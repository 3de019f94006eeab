"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.components import connected_components
from tickerpulse.llm.texts import map_texts
from tickerpulse.sources.store import TableStore

BITS = 64
#: What moving one row between tasks costs, in comparisons of two fingerprints.
ROW_COST = 100
#: Most fingerprints of one bucket that a task compares with each other.
TILE = 2048
#: A byte's bits, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def simhash(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of ``text``, as a signed number.

    Words are what lies between ASCII white space, with A-Z lower-cased. A bit is set if it is
    set in over half of the shingles' hashes. A text shorter than a shingle is one shingle; no
    words give 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts, ends)), "<u8", n)
    lanes = _SPREAD[hashes.view(np.uint8)].reshape(n, 8)
    sums = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0)  # a lane holds up to 255
    counts = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of each document; a null text has no words."""
    def hasher():
        return lambda texts: [pa.array([simhash(t, shingle_words) for t in texts], pa.int64())]

    return map_texts(docs, hasher, "fingerprint long", id_col, text_col)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each two bits are set together."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy())
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total, n = total + bits.T @ bits, n + len(values)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1)), pa.array([*total.ravel(), float(n)])], ["i", "n"])

    sums = dict(prints.select("fingerprint").mapInArrow(together, "i long, n double").groupBy("i").agg(F.sum("n")).collect())
    return int(sums.get(BITS * BITS, 0)), np.array([sums.get(i, 0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups, each grown by the bit that correlates most with it."""
    p = together.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    correlation = np.abs((together / n - np.outer(p, p)) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS + part) // parts:
            best = max(free, key=lambda b: correlation[b, group].mean())
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def allocate_thresholds(n: int, differ: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Least estimated cost, and how many differing bits each group allows (-1: the group isn't probed).

    If thresholds plus one add up to ``distance`` plus one, two fingerprints within ``distance``
    are within the threshold in some group. ``differ`` is each bit's chance to differ between two
    fingerprints; it gives the pairs that a group with a threshold lets through. Dynamic
    programming over the groups spends the sum where it costs least.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])  # of 0, 1, ... differing bits in the group
        for b in group:
            chance = np.convolve(chance, [1 - differ[b], differ[b]])
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold in range(-1, distance - spent + 1):
                rows = n * comb(len(group), threshold) if threshold >= 0 else 0
                pairs = n * n / 2 * chance[:threshold + 1].sum() * comb(len(group), max(threshold, 0))
                option = (cost + ROW_COST * rows + (pairs if threshold >= 0 else 0), [*chosen, threshold])
                step[spent + threshold + 1] = min(step.get(spent + threshold + 1, option), option)
        best = step
    return best[distance + 1]


def probe_masks(n: int, together: np.ndarray, distance: int) -> list[int]:
    """Bit masks such that two fingerprints within ``distance`` agree under one of them."""
    p = together.diagonal() / max(n, 1)
    layouts = [(allocate_thresholds(n, 2 * p * (1 - p), groups, distance), groups)
               for groups in (group_bits(max(n, 1), together, parts) for parts in range(1, distance + 3))]
    (_, thresholds), groups = min(layouts, key=lambda x: x[0])
    masks = []
    for group, threshold in zip(groups, thresholds):
        for skipped in combinations(group, threshold) if threshold >= 0 else ():
            mask = sum(1 << b for b in group if b not in skipped)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def link_near(prints: np.ndarray, distance: int) -> np.ndarray:
    """For ascending fingerprints, the index of the first one that each is linked to, directly or not."""
    root, left = np.arange(len(prints)), np.arange(len(prints))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= distance
            if near.any():
                root[left[near]] = first
                reached.extend(left[near].tolist())
                left = left[~near]
    return root


def _link_buckets(distance: int):
    """Link the fingerprints of each bucket; rows come sorted by bucket, then fingerprint."""

    def linked(prints: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.append(starts[1:], len(prints))
        a, b = [], []
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        a.append(prints[pairs + 1]), b.append(prints[pairs])
        large = ends - starts > 2
        for s, e in zip(starts[large].tolist(), ends[large].tolist()):
            own = prints[s:e]
            root = link_near(own, distance)
            other = np.flatnonzero(root != np.arange(e - s))
            a.append(own[other]), b.append(own[root[other]])
        return np.concatenate(a), np.concatenate(b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_bucket, rest_prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def edges(prints: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in linked(prints, starts)], ["a", "b"])

        for batch in batches:
            bucket = np.concatenate([rest_bucket, batch.column(0).to_numpy()])
            prints = np.concatenate([rest_prints, batch.column(1).to_numpy()])
            if not len(bucket):
                continue
            last = np.searchsorted(bucket, bucket[-1])  # the last bucket may go on in the next batch
            rest_bucket, rest_prints = bucket[last:], prints[last:]
            if last:
                yield edges(prints[:last], bucket[:last])
        if len(rest_bucket):
            yield edges(rest_prints, rest_bucket)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in ``distance`` bits or fewer, chains included.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id in the
    document's group, its own if it is alone.

    Each different fingerprint is filed once under every probe mask (see ``probe_masks``), and
    only those in one bucket are compared. A bucket gives each fingerprint one link at most, not
    all its pairs. A bucket over ``TILE`` fingerprints is cut into tiles, and each two tiles are
    compared as a bucket of their own, so no task holds more than two tiles at a time and no
    link is lost. Groups then come from the links' connected components.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows without an id
    get the id of their group, null if nobody in it has one.
    """
    store = TableStore(docs.sparkSession)
    every = store.save(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    unique = store.save(every.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "unique_fingerprints")
    masks = probe_masks(*bit_statistics(unique), distance)
    under_masks = F.transform(F.array(*[F.lit(m).cast("long") for m in masks]),
                              lambda m, i: F.xxhash64(i, F.col("fingerprint").bitwiseAND(m)))
    filed = unique.select("fingerprint", F.explode(under_masks).alias("bucket"))
    large = store.save(filed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
                       .select("bucket", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "large_buckets")
    own_tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != own_tile)
    tiled = F.transform(others, lambda t: F.xxhash64("bucket", F.least(t, own_tile), F.greatest(t, own_tile)))
    buckets = (filed.join(large, "bucket", "left")
               .select(F.explode(F.when(F.col("tiles").isNull(), F.array("bucket")).otherwise(tiled)).alias("bucket"), "fingerprint")
               .repartition("bucket").sortWithinPartitions("bucket", "fingerprint"))
    roots = connected_components(buckets.mapInArrow(_link_buckets(distance), "a long, b long"), store)
    grouped = (unique.join(roots, unique["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")))
    grouped = store.save(grouped, "grouped_fingerprints")
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = store.save(grouped.join(first, "root").select("fingerprint", "component_id"), "groups")
    return every.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
