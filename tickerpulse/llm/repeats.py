"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import id_and_text
from tickerpulse.sources.store import TableStore

#: Bytes of the short strings whose hashes sort long strings into groups.
ANCHOR = 64
#: Most long strings in a segment, and bytes of a text that are read at a time.
RUN, BLOCK = 1024, 1 << 20
#: Different segments in a group beyond which its strings are compared by hash.
LARGE_GROUP = 1000
#: Bytes of segments that are compared together.
SORTED = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _base_powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2^64, ``n`` of each or more."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.full((2, max(n, BLOCK // 8)), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def anchor_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``ANCHOR``-byte strings, and for each string of ``length`` bytes the least one in it."""
    n, width = len(data) - ANCHOR + 1, length - ANCHOR + 1
    powers, inverse = _base_powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[:len(data)])])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    # Least of each window: blocks as wide as the window, read from both ends.
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = hashes
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return hashes, np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(data: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut the ``length``-byte strings of a text into runs that share their least anchor hash.

    Gives the anchor hash, a hash of the segment's bytes, where its first string starts, how many
    strings start in it and how often the anchor occurs in it. Equal strings have equal anchor
    hashes, wherever they are; two in one segment need an anchor that occurs twice.
    """
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        hashes, keys = anchor_hashes(np.frombuffer(part, np.uint8), length)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        if (ends - starts).max() > RUN:
            starts = np.unique(np.concatenate([np.arange(s, e, RUN) for s, e in zip(starts, ends)]))
            ends = np.append(starts[1:], len(keys))
        for key, least, s, e in zip(keys[starts].view(np.int64).tolist(), keys[starts], starts.tolist(), ends.tolist()):
            anchors = int(np.count_nonzero(hashes[s:e + length - ANCHOR] == least))
            content = xxhash.xxh3_64_intdigest(part[s:e + length - 1])
            yield key, content - (1 << 64) if content >> 63 else content, begin + s, e - s, anchors


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``length``-byte strings at ascending ``starts`` also start elsewhere, and which earlier.

    The strings are ranked by doubling the compared prefix until it covers ``length`` bytes. Equal
    strings have equal ranks, and all but the first of them start earlier too. Matches beyond
    ``length`` change nothing and are not measured.
    """
    size = 8
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    ranks = np.unique(np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1]
    while 2 * size <= length:
        ranks = np.unique(ranks[:-size] * len(data) + ranks[size:], return_inverse=True)[1]
        size *= 2
    key = ranks[starts] * len(data) + ranks[starts + length - size]
    order = np.argsort(key)
    key = key[order]
    groups = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(groups, len(key)))
    first = np.repeat(np.minimum.reduceat(order, groups), sizes)
    elsewhere, earlier = np.empty(len(key), bool), np.empty(len(key), bool)
    elsewhere[order], earlier[order] = np.repeat(sizes > 1, sizes), order != first
    return elsewhere, earlier


def _ranges(marked: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))).tolist()
    return [{"start": s, "end": e} for s, e in zip(edges[0::2], edges[1::2])]


RANGES = "array<struct<start:int,end:int>>"
_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _match_groups(length: int):
    """Compare the segments of each group; rows come sorted by group, then first occurrence."""

    def compared(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
        counts = np.array([len(r[2]) - length + 1 for r in rows])
        begins = np.concatenate([[0], np.cumsum(counts + length - 1)[:-1]])
        offsets = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], counts)
        found = previous_factors(data, starts, length)
        parts = [[_ranges(marks[s:e]) for s, e in zip(offsets[:-1], offsets[1:])] for marks in found]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                           *(pa.array(p, _RANGES) for p in parts)], ["key", "content", "elsewhere", "earlier"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size > SORTED and row[0] != rows[-1][0]:
                    yield compared(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield compared(rows)

    return run


def _match_by_hash(texts: DataFrame, length: int, store: TableStore) -> DataFrame:
    """What ``_match_groups`` finds, for groups too large for one task: hashes of all strings, counted."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                n = len(text) - length + 1
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(text[i:i + length]) for i in range(n)), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key)), pa.array(np.full(n, content)), pa.array(np.arange(n, dtype=np.int32)),
                     pa.array(digests[0::2].copy()), pa.array(digests[1::2].copy())], ["key", "content", "at", "h1", "h2"])

    strings = texts.select("key", "content", "text").mapInArrow(hashed, "key long, content long, at int, h1 long, h2 long")
    strings = strings.join(texts.select("key", "content", "first"), ["key", "content"])
    place = F.struct("first", "at")
    # Saved, so that the join with a string that very many segments hold can be split.
    common = store.save(strings.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("lead")).where(F.col("n") > 1),
                        "common_strings")
    one = F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("end"))
    return (strings.join(common, ["h1", "h2"]).groupBy("key", "content")
            .agg(F.collect_list(one).alias("elsewhere"), F.collect_list(F.when(place != F.col("lead"), one)).alias("earlier")))


def find_repeats(texts: DataFrame, length: int, keep_first: bool, store: TableStore) -> DataFrame:
    """Where repeated strings start: ``doc_id``, ``row``, ``repeats`` (ranges of byte offsets)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                found = [(j, *s) for j, text in enumerate(part.column(2)) for s in segments(text.as_py(), length)]
                owner, key, content, start, n, anchors = zip(*found) if found else [()] * 6
                owner = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(key, pa.int64()), pa.array(content, pa.int64()),
                     pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(anchors, pa.int32())],
                    ["doc_id", "row", "key", "content", "start", "n", "anchors"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    data = texts.select("doc_id", "row", F.col("text").cast("binary").alias("data"))
    every = store.save(data.mapInArrow(cut, f"doc_id {id_type}, row long, key long, content long, start int, n int, anchors int"), "segments")
    differ = (F.min("content") != F.max("content")) | (F.max("anchors") > 1)
    shared = store.save(every.groupBy("key").agg(F.sum("anchors").alias("total"), differ.alias("differ"))
                        .where(F.col("total") > 1).select("key", "differ"), "shared_keys")
    candidates = store.save(every.join(shared, "key"), "shared_segments")
    distinct = store.save(candidates.groupBy("key", "content", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "row", "start")).alias("first"), F.max("n").alias("n")), "distinct_segments")
    # Groups with one content and no repeat inside need no comparison. For the others, fetch each content once.
    large = store.save(distinct.where("differ").groupBy("key").agg(F.count("*").alias("contents"))
                       .where(F.col("contents") > LARGE_GROUP).select("key", F.lit(True).alias("large")), "large_groups")
    wanted = (distinct.where("differ").join(large, "key", "left")
              .groupBy(F.col("first.doc_id").alias("w_id"), F.col("first.row").alias("w_row"))
              .agg(F.collect_list(F.struct("key", "content", "first", "n", "large")).alias("segments")))
    fetched = data.join(
        wanted.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("w_id")) & (F.col("row") == F.col("w_row")))
    fetched = store.save(fetched.select("data", F.explode("segments").alias("s")).select(
        "s.*", F.substring("data", F.col("s.first.start") + 1, F.col("s.n") + (length - 1)).alias("text"))
        .dropDuplicates(["key", "content"]), "segment_texts")
    small = (fetched.where(F.col("large").isNull()).select("key", "content", "text", "first")
             .repartition("key").sortWithinPartitions("key", "first").select("key", "content", "text")
             .mapInArrow(_match_groups(length), f"key long, content long, elsewhere {RANGES}, earlier {RANGES}"))
    matches = store.save(small.unionByName(_match_by_hash(fetched.where("large"), length, store)), "segment_matches")
    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("end")))
    own = F.struct("doc_id", "row", "start")
    if keep_first:
        repeats = F.when(own != F.col("first"), everything).otherwise(F.col("earlier"))
    else:
        repeats = F.when(F.col("copies") > 1, everything).otherwise(F.col("elsewhere"))
    verdicts = store.save(distinct.join(matches, ["key", "content"], "left").where(
        (F.col("copies") > 1) | (F.size("elsewhere") > 0)).select("key", "content", "copies", "first", "elsewhere", "earlier"), "verdicts")
    moved = F.transform(repeats, lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))
    return (candidates.join(verdicts, ["key", "content"]).select("doc_id", "row", moved.alias("repeats"))
            .where(F.size("repeats") > 0).groupBy("doc_id", "row").agg(F.flatten(F.collect_list("repeats")).alias("repeats")))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    With ``keep_first``, the first of equal strings stays (by id, then by place in the text); else
    all go. Strings are judged on the texts as given, in UTF-8, and never cross documents.

    Equal strings are brought together by the least hash of the short strings in them, and runs of
    strings with the same one are a segment. Most segments of copied text are equal as a whole and
    are only counted, by a hash of their bytes. The others' strings are ranked by their first
    ``length`` bytes, group by group, and those of equal rank are the repeats. Groups with very many different segments,
    around a passage that a large part of the corpus quotes, have their strings counted by 128-bit
    hash instead, so no task holds more than ``LARGE_GROUP`` segments of one group.

    Returns ``doc_id``, ``kept`` (bytes; a cut may fall inside a character), ``n_bytes`` and
    ``removed`` (maximal ranges of bytes, end exclusive). Null texts are empty. Repeated rows are
    copies like any other; rows that are equal in id and text get the same result.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    repeats = find_repeats(texts, length, keep_first, TableStore(docs.sparkSession))
    repeats = repeats.withColumnsRenamed({"doc_id": "r_id", "row": "r_row"}).hint("shuffle_hash")
    joined = texts.join(repeats, F.col("doc_id").eqNullSafe(F.col("r_id")) & (F.col("row") == F.col("r_row")), "left")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for data, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    if not found:
                        rows.append((data, len(data), []))
                        continue
                    change = np.zeros(len(data) + 1, np.int32)
                    np.add.at(change, [r["start"] for r in found], 1)
                    np.add.at(change, [r["end"] + length - 1 for r in found], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    rows.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), _ranges(gone)))
                kept, sizes, ranges = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                                                  pa.array(ranges, _RANGES)], ["doc_id", "kept", "n_bytes", "removed"])

    return joined.select("doc_id", F.col("text").cast("binary"), "repeats").mapInArrow(
        removed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, kept binary, n_bytes long, removed {RANGES}")
