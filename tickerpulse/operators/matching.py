"""Finding company keys inside normalised headline text.

A key matches when it occurs anywhere in the folded, lower-cased text as a plain
substring (no word boundaries). When several keys occur, the one with the lowest
register ordinal wins, whatever its position or length.

The dictionary becomes one Aho-Corasick automaton per task, which reads each text
once; a large one becomes several, built and used one after another. The time per
headline hardly depends on the number of keys, headlines are neither shuffled nor
exploded, and streams use the same plan as batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.dates import in_compact_range, in_open_range, parse_compact_date
from tickerpulse.functions.text import normalize_headline

# Bytes of keys in one automaton, which takes some 25 times as much memory in each Python worker,
# and bytes of texts that wait for each automaton where there are several.
AUTOMATON_BYTES = 8 << 20
WAITING_BYTES = 64 << 20
MATCHES = "array<struct<ordinal:bigint,entity:string,symbol:string>>"
_MATCHES = pa.list_(pa.struct([("ordinal", pa.int64()), ("entity", pa.string()), ("symbol", pa.string())]))


def with_norm_text(rows: DataFrame, text_col: str = "headline_text",
                   out: str = "norm_text") -> DataFrame:
    """Add the normalised text (see ``normalize_headline``)."""
    return rows.withColumn(out, normalize_headline(F.col(text_col)))


def normalized_headlines(headlines: DataFrame) -> DataFrame:
    """Every headline row with its parsed date (NULL when invalid) and folded text."""
    parsed = headlines.select(
        parse_compact_date("publish_date").alias("publish_date"),
        "headline_category", "headline_text")
    return with_norm_text(parsed)


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan yields at most half as many splits.

    A feed stored as a few large unsplittable files would otherwise fold and match
    on a handful of cores; a feed of many files is left as it is, with no shuffle.
    """
    if not min_partitions or df.isStreaming:
        return df
    return df.repartition(min_partitions) if 2 * df.rdd.getNumPartitions() <= min_partitions else df


def in_range_headlines(headlines: DataFrame, after: str, before: str,
                       min_partitions: int | None = None) -> DataFrame:
    """Rows with a valid compact date strictly between the bounds and non-NULL text,
    with their normalised text. The fold runs after the date filter.

    Compact dates sort as text, so the bounds are also put on the raw column, where
    the Parquet reader can skip row groups by them.
    """
    compact = in_compact_range("publish_date", after, before)
    parsed = headlines.where(compact).select(
        parse_compact_date("publish_date").alias("publish_date"),
        "headline_category", "headline_text")
    kept = parsed.where(in_open_range("publish_date", after, before)
                        & F.col("headline_text").isNotNull())
    return with_norm_text(spread(kept, min_partitions))


def build_automaton(entities: pa.Array, block: int = 0, blocks: int = 1) -> ahocorasick.Automaton:
    """An automaton over one block of the keys, giving their places in ``entities``."""
    automaton = ahocorasick.Automaton()
    for start in range(0, len(entities), 10_000):
        for place, key in enumerate(entities.slice(start, 10_000).to_pylist(), start):
            if blocks == 1 or crc32(key.encode("utf-8", "replace")) % blocks == block:
                automaton.add_word(key, place)
    automaton.make_automaton()
    return automaton


def find_places(texts: list[str | None], automaton: ahocorasick.Automaton) -> list[set[int]]:
    return [{place for _, place in automaton.iter(text)} if text and len(automaton) else set() for text in texts]


def pick_entries(entries: pa.StructArray, places: list[set[int]]) -> pa.Array:
    """For each text the entries at its places, lowest first, taken from the compact table of all entries."""
    ends = np.cumsum([0, *map(len, places)], dtype=np.int32)
    chosen = entries.take(pa.array([i for own in places for i in sorted(own)], pa.int64()))
    return pa.ListArray.from_arrays(pa.array(ends), chosen)


def key_finder(dictionary: DataFrame) -> Callable[[Column], Column]:
    """A column function giving the keys that a text contains, lowest ordinal first.

    Keys beyond ``AUTOMATON_BYTES`` are dealt to several automata. A task then gathers texts, reads
    them with one automaton after another and merges each text's matches, so that it never holds
    more than one automaton, whatever the size of the dictionary.
    """
    keys = dictionary.select("ordinal", "entity", "symbol")
    size = keys.agg(F.sum(F.octet_length("entity"))).first()[0] or 0
    blocks, waiting_bytes = 1 + size // (AUTOMATON_BYTES + 1), WAITING_BYTES
    table, fields = keys.orderBy("ordinal").toArrow(), list(_MATCHES.value_type)
    shared = dictionary.sparkSession.sparkContext.broadcast(
        pa.StructArray.from_arrays([table[f.name].combine_chunks().cast(f.type) for f in fields], fields=fields))
    built: list[ahocorasick.Automaton] = []  # filled once in each task

    def find(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(build_automaton(shared.value.field("entity")))
        return pick_entries(shared.value, find_places(texts.to_pylist(), built[0]))

    def find_in_turn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def searched(waiting: list[pa.Array]) -> Iterator[pa.Array]:
            found = [[set() for _ in texts] for texts in waiting]
            for block in range(blocks if waiting else 0):
                automaton = build_automaton(shared.value.field("entity"), block, blocks)
                for texts, places in zip(waiting, found):
                    for own, more in zip(places, find_places(texts.to_pylist(), automaton)):
                        own |= more
                del automaton  # before the next one is built
            for places in found:
                yield pick_entries(shared.value, places)

        waiting, size = [], 0
        for texts in batches:
            waiting.append(texts)
            size += texts.nbytes
            if size >= waiting_bytes:
                yield from searched(waiting)
                waiting, size = [], 0
        yield from searched(waiting)

    return F.arrow_udf(find if blocks == 1 else find_in_turn, MATCHES)


def tag_first_entity(rows: DataFrame, dictionary: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """Keep rows containing some key; add its lowest-ordinal ``entity``, ``symbol``, ``ordinal``."""
    # Unmatched rows are dropped by exploding an array of at most one element rather than by a
    # filter, which the optimizer would push below the text fold and so fold every text twice.
    tagged = rows.select(*rows.columns, F.explode(F.slice(key_finder(dictionary)(F.col(text_col)), 1, 1)).alias("_first"))
    return tagged.select(*rows.columns, "_first.entity", "_first.symbol", "_first.ordinal")


def tag_all_entities(rows: DataFrame, dictionary: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """One row per (row, contained key) with ``rank``: 1 for the lowest ordinal, then 2, ..."""
    exploded = rows.select(*rows.columns, F.posexplode(key_finder(dictionary)(F.col(text_col))).alias("_pos", "_m"))
    return exploded.select(*rows.columns, "_m.entity", "_m.symbol", "_m.ordinal",
                           (F.col("_pos") + 1).cast("int").alias("rank"))


def flag_mentions(rows: DataFrame, dictionary: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """Every row, with ``mentioned`` = 1 when some key occurs in its text, else 0."""
    found = F.size(key_finder(dictionary)(F.col(text_col))) > 0
    return rows.select(*rows.columns, found.cast("int").alias("mentioned"))


def count_pairs(rows: DataFrame, dictionary: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """How many rows contain both keys of each pair: ``entity_a`` < ``entity_b``, ``n``.

    Each row makes the pairs of its own keys; rows are never joined with each other.
    """
    own = rows.select(F.array_sort(F.transform(key_finder(dictionary)(F.col(text_col)), lambda m: m["entity"])).alias("own"))
    pairs = F.flatten(F.transform("own", lambda a, i: F.transform(
        F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a.alias("entity_a"), b.alias("entity_b")))))
    return own.select(F.explode(pairs).alias("p")).groupBy("p.entity_a", "p.entity_b").agg(F.count("*").alias("n"))


def singleton_matched_texts(flagged_or_tagged: DataFrame, text_col: str = "norm_text") -> DataFrame:
    """Normalised texts that occur on exactly one input row.

    The input holds only rows whose text contains a key; every row sharing a text
    shares its match, so dropping unmatched rows first never changes a text's count.
    """
    counts = flagged_or_tagged.groupBy(text_col).agg(F.count("*").alias("_copies"))
    return counts.where(F.col("_copies") == 1).select(text_col)


def whole_word_occurrence(text: Column, key: Column) -> Column:
    """True when some occurrence of key in text has no ASCII letter or digit on either side."""
    pattern = F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), key, F.lit("\\E(?![A-Za-z0-9])"))
    return F.regexp(text, pattern)
