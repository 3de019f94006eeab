"""Finding benchmark questions and answers inside documents."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import map_texts
from tickerpulse.sources.store import TableStore

#: Letters and digits as they are, A-Z lower-cased, other ASCII to spaces; bytes of other characters as they are.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in (bytes(range(256)).lower()))


#: Bytes of benchmark text in one automaton, which takes some 35 times as much memory.
AUTOMATON_BYTES = 10 << 20
#: Letters that spell a word's number: enough for 16 million different words.
LETTERS = 3
#: Number of a text's words that the benchmark lacks, and of places outside the text.
UNKNOWN = -2


def normal_words(data: bytes) -> list[bytes]:
    """The words of UTF-8 text: runs of ASCII letters and digits and of all other characters above ASCII."""
    return data.translate(_NORMAL).split()


def spell(numbers: np.ndarray) -> str:
    """Word numbers in letters, LETTERS each. The first, second and third letter are of different
    alphabets, so a match can't start inside a word, and small alphabets keep the automaton's nodes small.

    The automaton tries a node's letters one by one, and every word begins at the root. So the highest
    digits come first, which few different letters spell; UNKNOWN has one that starts no item's word.
    """
    letters = (numbers[:, None] >> np.array([16, 8, 0], np.int32) & 255) + np.array([0x100, 0x200, 0x300], np.int32)
    return letters.astype("<u2").tobytes().decode("utf-16-le")


class Benchmark:
    """Benchmark items as numbered words, and an automaton that finds parts of them.

    Every run of ``window`` words holds one of the parts of half its length into which an item is cut,
    so the automaton needs each word of an item once. Around a part that occurs in a text, the words
    are compared with the item's. An item shorter than the window is one part and has to match whole.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, part = window, max(1, window // 2)
        self.numbers: dict[bytes, int] = {}
        own = [(item, [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words((text or "").encode("utf-8", "replace"))])
               for item, text in items]
        own = [(item, words) for item, words in own if words]
        self.items = [item for item, _ in own]
        gap = [-1] * window  # between items, so that no match runs from one into the next
        self.words = np.array([w for _, words in own for w in (*gap, *words)] + gap, np.int32)
        places: dict[tuple[int, ...], list[int]] = {}
        lengths = np.array([len(words) for _, words in own], np.int64)
        self.begins = np.cumsum(lengths + window) - lengths
        self.needed = np.minimum(lengths, window)
        for begin, (_, words) in zip(self.begins.tolist(), own):
            size = part if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places.setdefault(tuple(words[at:at + size]), []).append(begin + at)
        self.places = [np.array(found, np.int32) for found in places.values()]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, key in enumerate(places):
            self.automaton.add_word(spell(np.array(key, np.int32)), i * window + len(key) - 1)
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside a match, and the items matched."""
        change, items = np.zeros(len(words) + 1, np.int64), set()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(UNKNOWN)), np.int32, len(words))
        edge = np.full(self.window, UNKNOWN, np.int32)
        text = np.concatenate([edge, numbers, edge])
        for end, found in self.automaton.iter(spell(numbers)):
            places, size = self.places[found // self.window], found % self.window + 1
            at = end // LETTERS + 1 - size
            before, after = (self._agreeing(text, at + self.window + shift, places + shift, step, self.window - size)
                             for shift, step in ((0, -1), (size - 1, 1)))
            item = np.searchsorted(self.begins, places, "right") - 1
            whole = before + size + after >= self.needed[item]
            np.add.at(change, at - before[whole], 1)
            np.add.at(change, at + size + after[whole], -1)
            items.update(self.items[i] for i in item[whole].tolist())
        return np.flatnonzero(np.cumsum(change[:-1])), items

    def _agreeing(self, text: np.ndarray, at: int, places: np.ndarray, step: int, most: int) -> np.ndarray:
        """How many words in a row, ``most`` at most, are the same next to ``at`` and next to each place."""
        same, count = np.ones(len(places), bool), np.zeros(len(places), np.int64)
        for i in range(step, step * (most + 1), step):
            same &= self.words[places + i] == text[at + i]
            if not same.any():
                break
            count += same
        return count


_ready: dict[str, Benchmark] = {}


def ready(key: str, items: list[tuple[str, str]], window: int) -> Benchmark:
    """The benchmark for ``key``, built once in each process and kept for the tasks that follow."""
    if key not in _ready:
        _ready.clear()
        _ready[key] = Benchmark(items, window)
    return _ready[key]


def scan_text(text: str, benchmark: Benchmark) -> tuple[int, list[dict], list[str]]:
    """Number of words, the words inside matches with their place in ``text``, and the items matched."""
    data = text.encode("utf-8", "replace")
    words = normal_words(data)
    if not words or not benchmark.items:
        return len(words), [], []
    hit, items = benchmark.find(words)
    if not items:
        return len(words), [], []
    # Normalising keeps each byte's place, so a word starts and ends where it does in the text.
    raw = np.frombuffer(data, np.uint8)
    inside = np.frombuffer(data.translate(_NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    starts, ends = chars[edges[0::2]], chars[edges[1::2]]
    return len(words), [{"word": w, "start": s, "end": e} for w, s, e in
                        zip(hit.tolist(), starts[hit].tolist(), ends[hit].tolist())], sorted(items)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                         text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                         automaton_bytes: int = AUTOMATON_BYTES, carry: Sequence[str] = ()) -> DataFrame:
    """Find every run of ``window`` words that documents share with benchmark items.

    Returns ``doc_id``, ``n_words``, ``hits`` (each word inside a match: its number, and its start
    and end in the original text in code points, end exclusive) and ``items`` (ids of the items
    found, as strings), and the columns that ``carry`` names. An item with fewer words is searched as a whole; one without words is
    never found.

    One automaton over the normalised items reads each text once. The items go to every task, so
    their size is measured first: beyond ``automaton_bytes`` they are dealt to several automata,
    which read the texts one after another, so that no task holds more than one. Each row then gets
    a number of its own, by which its findings are put together.

    Null texts have no words. Every row gets a row, also those that share an id or have none.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // automaton_bytes
    fields = "n_words long, hits array<struct<word:int,start:int,end:int>>, items array<string>"
    if blocks > 1:  # saved, so that each automaton sees the same numbers
        columns = [F.col(c) for c in dict.fromkeys([id_col, text_col, *carry])]
        docs = TableStore(docs.sparkSession).save(
            docs.select(*columns, F.monotonically_increasing_id().alias("_row")), "numbered_documents")
        carry = [*carry, "_row"]
    kinds = pa.int64(), pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())

    def scan(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        shared, key = docs.sparkSession.sparkContext.broadcast([(str(r.item), r.text) for r in own]), uuid.uuid4().hex

        def scanner():
            benchmark = ready(key, shared.value, window)

            def scan_all(texts: list[str]) -> list[pa.Array]:
                columns = zip(*(scan_text(t, benchmark) for t in texts)) if texts else [()] * 3
                return [pa.array(c, k) for c, k in zip(columns, kinds)]

            return scan_all

        return map_texts(docs, scanner, fields, id_col, text_col, carry)

    out = reduce(DataFrame.unionByName, map(scan, range(blocks)))
    if blocks == 1:
        return out
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return out.groupBy("_row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), together("hits"),
                                   together("items"), *[F.first(c).alias(c) for c in carry[:-1]]).drop("_row")
