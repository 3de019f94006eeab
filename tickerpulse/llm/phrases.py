"""Phrases whose words go together more often than their parts would suggest.

Frequent phrases are found by dynamic itemset counting. The documents are dealt to shards, which are
scanned in turn, again and again. A phrase joins in as soon as both phrases that it is made of, without
its last and without its first word, have reached the threshold, so several lengths are counted in the
same scan. It is counted for one full cycle, which gives each shard once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.sources.store import TableStore

SHARDS = 2
LONGEST = 4
#: Bits of the filter of frequent phrases that all tasks get. More phrases make it less sharp: then more
#: phrases are counted, but none is missed.
FILTER_BITS = 1 << 26
#: The place of a hash in the filter is in its highest bits, so sorted hashes are in order of their places.
PLACE = np.uint64(64 - 26)
#: Bytes of text split into words together, of hashed words counted together, and of text in which phrases are named together.
SPLIT, COUNT, NAME = 1 << 22, 1 << 22, 1 << 21
#: Hashes that a task adds up at once; it holds more only if they all differ.
ADD = 1 << 20
#: Hashes in a stored row. Pages are compressed outside the heap, so they are closed after few rows.
ROW = 1 << 15
SMALL_PAGES = {"parquet.page.size.row.check.min": "1"}
#: Shares in which the phrases of a language are ranked before the whole.
SHARES = 32
#: Marks hashes of the longest phrases, which no other phrase waits for.
LAST = np.uint64(1)

Filter = np.ndarray | None


@lru_cache(maxsize=2)
def unpack(packed: bytes | None) -> Filter:
    return packed and np.frombuffer(zlib.decompress(packed), np.uint8)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, int]:
    """Lower-case words of all texts as numbers, the words they stand for, and the number for a break.

    Breaks stand between texts and for each of ``.,;:!?`` and the line ends.
    """
    lines = pc.replace_substring_regex(pc.replace_substring(pc.ascii_lower(texts), "\t", " "), "[.,;:!?\n\x0b\x0c\r]", " \n ")
    words = pc.list_flatten(pc.split_pattern(pc.binary_join_element_wise(lines, "\n", " "), " "))
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, coded.dictionary.index("\n").as_py()


def hash_words(words: pa.Array, lang: str) -> np.ndarray:
    start = f"{lang}\n".encode("utf-8", "replace")
    return np.fromiter((xxhash.xxh64_intdigest(start + w) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words))


def longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those without the last word and of the last words."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


def held(known: Filter, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in a filter; nothing is in a missing one."""
    if known is None:
        return np.zeros(len(hashes), bool)
    places = hashes >> PLACE
    return (known[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def hash_texts(texts: pa.Array, lang: str) -> np.ndarray:
    """The hashes of all words of the texts in order; breaks are 0."""
    codes, words, gap = split_words(texts)
    hashes = hash_words(words, lang)
    hashes[gap] = 0
    return hashes[codes]


def split_at_breaks(words: np.ndarray) -> list[np.ndarray]:
    """Hashed words in rows of about ``ROW``, each up to a break, so that no phrase is cut."""
    ends = np.flatnonzero(words == 0) + 1
    return np.split(words, np.unique(ends[np.searchsorted(ends, np.arange(ROW, len(words), ROW))]))


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array starts."""
    return np.flatnonzero(np.concatenate([ordered[:1] == ordered[:1], ordered[1:] != ordered[:-1]]))


def tally(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and how often each occurs. Sorts ``hashes`` in place."""
    hashes.sort()
    starts = run_starts(hashes)
    return hashes[starts], np.diff(starts, append=len(hashes)).astype(np.uint32)


def count_new(words: np.ndarray, frequent: Filter, earlier: Filter, first_cycle: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of the phrases to count now, length by length, from the hashes of the words.

    These are the phrases made of two that are ``frequent``, without those for which this held
    ``earlier``, a cycle ago: they were counted here then. All words are counted in the first cycle.
    """
    places = np.flatnonzero(words)  # where phrases of the length in turn start
    hashes, done = words[places], np.full(len(places), not first_cycle)
    for size in range(1, LONGEST + 1):
        if size == LONGEST:
            yield tally(hashes[~done] | LAST)
            break
        yield tally(hashes[~done] & ~LAST)
        kept = held(frequent, hashes)
        places, hashes, done = places[kept], hashes[kept], done[kept]
        done &= held(earlier, hashes)
        follows = np.flatnonzero(np.diff(places) == 1)
        places, hashes, done = places[follows], hashes[follows], done[follows] & done[follows + 1]
        hashes = longer(hashes, words[places + size])


def count_known(texts: pa.Array, lang: str, frequent: Filter) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, phrases and counts of the ``frequent`` phrases in ``texts``; as length 0 the number of all words."""
    codes, words, gap = split_words(texts)
    single = hash_words(words, lang)[codes]
    hashes, numbers, active = single, codes, codes != gap
    yield 0, pa.array([""]), np.array([active.sum()])
    for size in range(1, LONGEST + 1):
        places = np.flatnonzero(active & held(frequent, hashes))
        _, first, own, counts = np.unique(numbers[places], return_index=True, return_inverse=True, return_counts=True)
        parts = [words.take(pa.array(codes[places[first] + i])) for i in range(size)]
        yield size, pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0], counts
        if size < LONGEST:
            known, told_apart = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
            known[places], told_apart[places] = True, own
            active = known[:-1] & known[1:]
            numbers = told_apart[:-1] * len(words) + codes[size:]
            hashes = longer(hashes[:-1], single[size:])


def in_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of the batches in tables of about ``size`` bytes; only a single row may be larger."""
    waiting, held = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
            if held and held + part.nbytes > size:
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
            waiting.append(part)
            held += part.nbytes
    if waiting:
        yield pa.Table.from_batches(waiting)


def by_language(docs: DataFrame, count: Callable[[pa.Array, str], Iterator[pa.RecordBatch]], schema: str, size: int) -> DataFrame:
    """Apply ``count`` to the texts of each language, about ``size`` bytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_chunks(batches, size):
            for lang in rows["lang"].unique().to_pylist():
                texts = rows.filter(pc.equal(rows["lang"], lang))["text"].combine_chunks()
                yield from count(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, lang)

    return docs.select("lang", "text").mapInArrow(run, schema)


def split_parts(hashes: np.ndarray, width: int) -> Iterator[tuple[int, slice]]:
    """Which parts of the filter, ``width`` places each, sorted ``hashes`` belong to, and where each has its own."""
    parts, starts = np.unique((hashes >> PLACE) // np.uint64(width), return_index=True)
    yield from zip(parts.tolist(), map(slice, starts, [*starts[1:], len(hashes)]))


def pack_places(places: np.ndarray, width: int) -> bytes:
    bits = np.zeros(width, bool)
    bits[places] = True
    return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)


class Counts:
    """Counts by hash, added to scan by scan.

    Hashes travel in packed arrays, one for each part of the filter, and one task adds up each part. A count
    goes as soon as it is settled: the phrase has reached ``least``, which the filter says from then on, or has
    been counted for a full cycle. ``shorter`` and ``longest`` are the filters of the phrases that reached it.
    """

    COUNTED = pa.schema([("part", pa.int32()), ("born", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
    SETTLED = pa.schema([*COUNTED, ("shorter", pa.binary()), ("longest", pa.binary())])

    def __init__(self, store: TableStore, least: int):
        self.store, self.least = store, least
        self.parts = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        self.width = -(-FILTER_BITS // (8 * self.parts)) * 8  # places in each part, in whole bytes
        self.open: DataFrame | None = None  # the counts that are not settled
        self.shorter, self.longest = np.zeros((2, self.parts * self.width // 8), np.uint8)

    def add(self, scan: int, words: DataFrame, count: Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> None:
        """Add what ``count`` finds in the hashed ``words`` of a scan."""
        least, width, counted_schema, settled_schema = self.least, self.width, self.COUNTED, self.SETTLED

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in in_chunks(batches, COUNT):
                for hashes, counts in count(np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint64)):
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part, "born": scan, "hashes": hashes[own].tobytes(), "counts": counts[own].tobytes()}
                         for part, own in split_parts(hashes, width)], counted_schema)

        def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            all_hashes, all_counts, all_born = add_up(batches)
            for part, own in split_parts(all_hashes, width):
                hashes, counts, born = all_hashes[own], all_counts[own], all_born[own]
                often, last = counts >= least, (hashes & LAST).astype(bool)
                places = (hashes >> PLACE).astype(np.int64) - part * width
                reached = {"shorter": pack_places(places[often & ~last], width), "longest": pack_places(places[often & last], width)}
                for start in range(scan, max(-1, scan + 1 - SHARDS), -1):
                    left = np.flatnonzero(~often & (born == start))
                    for row in (left[i:i + ROW] for i in range(0, max(1, len(left)), ROW)):
                        yield pa.RecordBatch.from_pylist(
                            [{"part": part, "born": start, "hashes": hashes[row].tobytes(),
                              "counts": counts[row].astype(np.uint32).tobytes(), **reached}], settled_schema)
                        reached = {}

        every = words.mapInArrow(counted, "part int, born int, hashes binary, counts binary")
        if self.open is not None:
            every = every.union(self.open.select(*every.columns))
        self.open = self.store.save(
            every.repartitionById(self.parts, F.col("part")).mapInArrow(
                settled, "part int, born int, hashes binary, counts binary, shorter binary, longest binary"),
            f"phrase_counts_{scan}", options=SMALL_PAGES)
        if scan:
            self.store.remove(f"phrase_counts_{scan - 1}")
        size = width // 8
        for part, shorter, longest in self.open.where("shorter is not null").select("part", "shorter", "longest").collect():
            for known, more in ((self.shorter, shorter), (self.longest, longest)):
                known[part * size:(part + 1) * size] |= np.frombuffer(zlib.decompress(more), np.uint8)


def add_up(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All hashes of packed counts, sorted, each with its sum and the first scan that has it."""

    def joined(waiting: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, counts, born = map(np.concatenate, zip(*waiting))
        if not len(hashes):
            return hashes, counts, born
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = run_starts(hashes)
        return hashes[starts], np.add.reduceat(counts[order], starts), np.minimum.reduceat(born[order], starts)

    waiting, size, most = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))], 0, ADD
    for batch in batches:
        for row in batch.to_pylist():
            hashes = np.frombuffer(row["hashes"], np.uint64)
            waiting.append((hashes, np.frombuffer(row["counts"], np.uint32).astype(np.int64), np.full(len(hashes), row["born"], np.int32)))
            size += len(hashes)
            if size > most:
                waiting = [joined(waiting)]
                size = len(waiting[0][0])
                most = max(ADD, 2 * size)
    return joined(waiting)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of up to four words that occur ``least`` times in a language: ``lang``, ``size``, ``phrase``, ``n``.

    The row of size 0 has the number of all words of the language. Scans count hashes; a last one
    counts the phrases found by their words, so that equal hashes do no harm.
    """
    spark, store = docs.sparkSession, TableStore(docs.sparkSession)

    def coded(texts: pa.Array, lang: str) -> Iterator[pa.RecordBatch]:
        for words in split_at_breaks(hash_texts(texts, lang)):
            yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()])], ["words"])

    shard = (F.spark_partition_id() + F.monotonically_increasing_id()) % SHARDS
    dealt = store.save(by_language(docs, coded, "words binary", SPLIT).withColumn("shard", shard.cast("int")), "phrase_shards", ["shard"], SMALL_PAGES)
    table = Counts(store, least)
    filters: list[bytes | None] = [None]
    share = spark.sparkContext.broadcast
    while len(filters) <= SHARDS or filters[-1] != filters[-1 - SHARDS]:
        scan = len(filters) - 1
        known = share((filters[-1], filters[-1 - SHARDS] if scan >= SHARDS else None))

        def count(words: np.ndarray, known=known, first_cycle=scan < SHARDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            return count_new(words, *map(unpack, known.value), first_cycle)

        table.add(scan, dealt.where(F.col("shard") == scan % SHARDS).select("words"), count)
        filters.append(zlib.compress(table.shorter.tobytes(), 1))
        known.destroy()
    found = share(zlib.compress((table.shorter | table.longest).tobytes(), 1))

    def name(texts: pa.Array, lang: str) -> Iterator[pa.RecordBatch]:
        for length, phrases, counts in count_known(texts, lang, unpack(found.value)):
            same = lambda value, kind: pa.array([value] * len(phrases), kind)
            yield pa.RecordBatch.from_arrays([same(lang, pa.string()), same(length, pa.int32()), phrases, pa.array(counts)],
                                             ["lang", "size", "phrase", "n"])

    named = by_language(docs, name, "lang string, size int, phrase string, n long", NAME)
    return named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words most belong together.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times; ``score``
    is 2,000,000 a / (l + r), rounded down, at the cut where it is lowest. Phrases with ``a`` under
    ``least`` are left out, and those that a longer one contains at four fifths of their places or
    more. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``. Ties go to the more frequent phrase, then to the first by its bytes.

    Texts without a language count as ``und``; null and empty texts have no words.
    """
    store = TableStore(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = store.save(frequent_phrases(texts, least), "frequent_phrases")
    phrases = counts.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a"))
    part = lambda name, count: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inside = F.expr("""flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1),
                       i -> array_join(slice(split(phrase, ' '), i, w), ' '))))""")
    around = (phrases.where("size > 2").select("lang", F.explode(inside).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        "longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")
    first = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    # Each share of a language gives its own first phrases, so the task that ranks them has a bounded number.
    leading = own.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES))).withColumn("rank", first("share")).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    return (leading.withColumn("rank", first()).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"))
