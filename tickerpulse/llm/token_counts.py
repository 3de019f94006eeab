"""Counting the tokens of a unigram tokenizer without encoding."""

from __future__ import annotations

import re
from math import log

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickerpulse.llm.texts import map_texts

SPACE = "▁"
#: What the best path is sought through at a time: a word with all spaces before it, spaces alone, or a line break.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: What an unknown character costs below the least score, as unigram tokenizers have it.
UNKNOWN_PENALTY = 10.0
#: Words whose count is remembered before starting afresh, and the longest ones remembered.
REMEMBERED, LONGEST = 400_000, 64


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, without control and byte pieces.

    A merge-based file has ranks for scores. By Zipf's law they are turned into log-probabilities,
    in whole thousandths, so that sums are exact and equally good splits tie wherever they occur.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if all(score == int(score) for _, score in pieces):
        return [(piece, -float(round(1000 * log(2 - score)))) for piece, score in pieces]
    return pieces


class Counter(dict):
    """Token counts by word; a word starts with its spaces, each as ``SPACE``, unless it begins a line."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.within_units = all(UNIT.fullmatch(piece) for piece, _ in vocabulary)

    def count(self, word: str) -> int:
        """Pieces on the best path through ``word``; an unknown character counts its UTF-8 bytes.

        The automaton reports, for each end, the longest piece first, which is the one that starts
        first; a later one replaces it only if strictly better. That is how the tokenizer breaks ties.
        """
        n = len(word)
        best, counts = [0.0] + [None] * n, [0] * (n + 1)
        done = 0

        def unknown_until(end: int) -> None:
            """Settle the positions up to ``end`` that no piece reaches."""
            for i in range(done + 1, end + 1):
                if best[i] is None:
                    best[i] = best[i - 1] + self.unknown
                    counts[i] = counts[i - 1] + len(word[i - 1].encode("utf-8", "replace"))

        for last, (length, score) in self.pieces.iter(word):
            end = last + 1
            if end - 1 > done:
                unknown_until(end - 1)
                done = end - 1
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], counts[end] = total, counts[end - length] + 1
        unknown_until(n)
        return counts[n]

    def __missing__(self, word: str) -> int:
        n = self.count(word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def count_text(self, text: str) -> int:
        """Tokens of ``text``, which starts with a space, its own or an added one."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        if marked[0] != SPACE:
            marked = SPACE + marked
        if not self.within_units:
            return self.count(marked)
        if SPACE * 2 in marked:
            return sum(map(self.__getitem__, UNIT.findall(marked)))
        # Between single spaces, splitting gives the same units in less time.
        return sum(map(self.__getitem__, filter(None, marked.replace(SPACE, f" {SPACE}").replace("\n", " \n ").split(" "))))


_counters: dict[int, Counter] = {}


def counter(vocabulary: list[tuple[str, float]]) -> Counter:
    """The counter for a vocabulary, kept for the tasks that follow in this process."""
    key = hash(tuple(vocabulary))
    if key not in _counters:
        _counters.clear()
        _counters[key] = Counter(vocabulary)
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``n_tokens`` of each document under a unigram vocabulary.

    The count is that of the best split of the whole text into pieces. If no piece holds a space
    behind another character, or a line break beside one, that split consists of the best splits of
    the words, each with all the spaces before it, and is found word by word. Bytes stand for unknown characters. Null and empty texts have no tokens. Every row gets a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counts():
        own = counter(shared.value)
        return lambda texts: [pa.array(map(len, texts), pa.int64()), pa.array(map(own.count_text, texts), pa.int64())]

    return map_texts(docs, counts, "n_chars long, n_tokens long", id_col, text_col)
