"""Toxicity scores from a support vector machine over a gap-tolerant string kernel."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.texts import id_and_text, map_texts

#: Length of the subsequences compared, and what each character they span is worth.
ORDER, DECAY = 4, 0.6
#: Longest and shortest landmark, and the most landmarks.
SHORT, LONG, LANDMARKS = 5, 9, 40
#: Strings among which the landmarks are chosen.
CANDIDATES = 4000
#: Longer words are read in overlapping pieces of this length.
PIECE = 32
#: Words whose kernel values are remembered before starting afresh.
REMEMBERED = 200_000
CHUNK = 1 << 20

_LETTERS = str.maketrans("013457@$", "oieastas")  # digits and signs that stand for letters
_INNER = re.compile(r"[^\w]+|_+")
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def plain(word: str) -> str:
    """The letters of ``word`` between marks for its ends, look-alike digits and signs read as letters."""
    if not word.isalpha():
        bare = word.strip(".,;:!?\"'()[]*")
        word = bare if bare.isalpha() or bare.isdigit() else _INNER.sub("", bare.translate(_LETTERS))
    return f"<{word}>"


def _codes(strings: list[str], width: int, fill: str) -> np.ndarray:
    """Characters by place (rows) and string (columns), padded with ``fill``."""
    padded = "".join([s.ljust(width, fill) for s in strings]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(padded, "<u4").reshape(-1, width).T.copy()


def subsequence_kernel(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """The weight of the subsequences that each column of ``s`` shares with the same column of ``t``.

    A common subsequence of ``ORDER`` characters counts ``DECAY`` to the power of the characters it
    spans in both strings, so gaps and inserted characters lower it but don't break it.
    """
    width, n = t.shape
    decay = np.float32(DECAY)
    # partial[p, j]: subsequences of p characters in the first string so far and j characters of the second
    partial = np.zeros((ORDER, width + 1, n), np.float32)
    partial[0] = 1
    total = np.zeros(n, np.float32)
    run, same = np.empty(n, np.float32), np.empty((width, n), np.float32)
    for char in s:
        np.multiply(t == char, decay * decay, out=same)
        total += (same * partial[ORDER - 1, :-1]).sum(axis=0)
        for p in range(ORDER - 1, 0, -1):
            new = same * partial[p - 1, :-1]
            partial[p] *= decay
            run[:] = 0
            for j in range(width):
                run *= decay
                run += new[j]
                partial[p, j + 1] += run
    return total


def kernel_rows(words: list[str], landmarks: list[str], scale: np.ndarray) -> np.ndarray:
    """Kernel values of words (rows) and landmarks: about 1 where a word contains the landmark.

    The cube of the string kernel, a kernel as well, keeps chance likeness near 0. Long words give
    the highest values of their pieces. A word that lacks over a quarter of a landmark's different
    letters has value 0.
    """
    rows = np.zeros((len(words), len(landmarks)), np.float32)
    owners, pieces = [], []
    for i, word in enumerate(words):
        for start in range(0, max(1, len(word) - PIECE // 2), PIECE // 2) if len(word) > PIECE else (0,):
            owners.append(i)
            pieces.append(word[start:start + PIECE])
    if not pieces:
        return rows
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    t = _codes(landmarks, max(map(len, landmarks)), "\0")
    order = np.argsort(lengths, kind="stable")
    for part in (order[k:k + 2048] for k in range(0, len(order), 2048)):
        s = _codes([pieces[i] for i in part], max(1, int(lengths[part[-1]])), "\1")
        letters = _letter_sets(s, "\1")
        for first in range(0, len(landmarks), 8):
            few = np.arange(first, min(first + 8, len(landmarks)))
            own = _letter_sets(t[:, few], "\0")
            shared = np.bitwise_count(letters[:, None] & own[None])
            which, mark = np.nonzero(4 * shared >= 3 * np.bitwise_count(own)[None])
            if len(which):
                values = subsequence_kernel(s[:, which], t[:, few[mark]]) / scale[few[mark]]
                np.maximum.at(rows, (np.array(owners)[part[which]], few[mark]), np.minimum(values, 1.2) ** 3)
    return rows


def _letter_sets(codes: np.ndarray, fill: str) -> np.ndarray:
    """The characters of each column as bits; some share a bit."""
    bits = np.where(codes == ord(fill), np.uint64(0), np.uint64(1) << (codes % 64).astype(np.uint64))
    return np.bitwise_or.reduce(bits, axis=0)


class SentenceReader:
    """Kernel values of sentences: for each landmark, those of the word that is most like it."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        own = _codes(landmarks, max(map(len, landmarks)), "\0")
        self.scale = np.array([subsequence_kernel(own[:len(x), [i]], own[:, [i]])[0] for i, x in enumerate(landmarks)])
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}  # twice the row, plus 1 if the word ends a sentence
        self.rows: dict[str, int] = {}
        self.values = np.zeros((1024, len(self.landmarks)), np.float32)

    def words(self, text: str) -> list[str]:
        """Words in lower case; letters spelled out one by one also give the word they spell."""
        text = text.lower()
        space = np.frombuffer(text.encode("utf-8", "replace"), np.uint8) == 32
        spelled = [m[0].replace(" ", "") for m in _SPELLED.finditer(text)] if (space[:-4] & space[2:-2] & space[4:]).any() else []
        return text.split() + spelled

    def learn(self, new: set[str]) -> None:
        bases = {w: plain(w) for w in new}
        unknown = [*filterfalse(self.rows.__contains__, {*bases.values()})]
        first = len(self.rows)
        while first + len(unknown) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[first:first + len(unknown)] = kernel_rows(unknown, self.landmarks, self.scale)
        self.rows.update(zip(unknown, range(first, first + len(unknown))))
        self.places.update((w, 2 * self.rows[b] + (w[-1] in ".!?")) for w, b in bases.items())

    def read(self, texts: list[str]) -> Iterator[np.ndarray]:
        """A row for each sentence of each text; one row of zeros for a text without words."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < CHUNK:
                size += len(texts[end])
                end += 1
            split, start = [self.words(t) for t in texts[start:end]], end
            if len(self.places) > REMEMBERED:
                self.forget()
            self.learn(set(filterfalse(self.places.__contains__, set().union(*split))))
            for words in split:
                if not words:
                    yield np.zeros((1, len(self.landmarks)), np.float32)
                    continue
                places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
                begins = np.concatenate([[0], np.flatnonzero(places[:-1] & 1) + 1])
                yield np.maximum.reduceat(self.values[places >> 1], begins)


@dataclass
class ToxicityModel:
    """Landmarks, the machine's weights on their kernel values, and the line that turns a margin into odds."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, reader: SentenceReader, texts: list[str]) -> list[float]:
        """The score of each text is that of its most toxic sentence."""
        margins = np.array([(rows @ self.weights).max() for rows in reader.read(texts)], float) + self.bias
        return (1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -50, 50)))).tolist()


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Strings inside words that between them mark the toxic documents, each document twice if possible."""

    def strings(words: set[str]) -> set[str]:
        return {w[i:i + n] for w in words for n in range(SHORT, LONG + 1) for i in range(len(w) - n + 1)}

    seen = Counter(w for words in clean for w in words)
    often = Counter(s for words in toxic for s in strings({w for w in words if seen[w] <= len(clean) // 200}))
    likely = {s for s, n in often.most_common(10 * CANDIDATES) if n >= 2}
    against = Counter(s for words in clean for s in strings(words) & likely)
    excess = {s: often[s] - 2 * against[s] * len(toxic) / max(len(clean), 1) for s in likely}
    best = sorted(likely, key=lambda s: (-excess[s], -len(s), s))[:CANDIDATES]
    place = {s: i for i, s in enumerate(best)}
    holds = np.zeros((len(best), len(toxic)), np.float32)
    for i, words in enumerate(toxic):
        holds[[place[s] for s in strings(words) & place.keys()], i] = 1
    cost = np.array([2 * against[s] * len(toxic) / max(len(clean), 1) for s in best])
    longer = np.array([len(s) * len(toxic) / 1000 for s in best])
    missing = np.full(len(toxic), 2.0)
    chosen: list[str] = []
    while best and len(chosen) < LANDMARKS:
        gain = holds @ np.minimum(missing, 1) - cost
        top = int((gain + longer).argmax())
        if gain[top] < max(2, len(toxic) / 200):
            break
        missing = np.maximum(missing - holds[top], 0)
        cost[top] = np.inf
        if not any(best[top] in c or c in best[top] for c in chosen):
            chosen.append(best[top])
    return chosen or best[:LANDMARKS] or ["\0" * SHORT]


def fit_machine(rows: np.ndarray, labels: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, both classes weighing the same; Newton steps."""
    x = np.hstack([rows, np.ones((len(rows), 1))]).astype(np.float64)
    y = np.where(labels, 1.0, -1.0)
    weight = np.where(labels, 1 / max(labels.sum(), 1), 1 / max((~labels).sum(), 1)) * len(rows) * cost / 2
    w, inside = np.zeros(x.shape[1]), None
    for _ in range(50):
        now = y * (x @ w) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        xi, wi = x[inside], weight[inside]
        w = np.linalg.solve(np.eye(x.shape[1]) + (xi * wi[:, None]).T @ xi, xi.T @ (wi * y[inside]))
    return w[:-1], float(w[-1])


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from labelled documents which of their sentences are toxic.

    All sentences of clean documents are clean. A toxic document lends one toxic sentence: at first
    the one most like a landmark, then the one that the machine learned so far finds worst. The
    Nyström map takes the kernel values of a sentence to the space of the landmarks.
    """
    labels = np.array(labels, bool)
    find = SentenceReader(["\0" * SHORT])
    words = [{plain(w) for w in find.words(t)} for t in texts]
    landmarks = choose_landmarks([w for w, y in zip(words, labels) if y], [w for w, y in zip(words, labels) if not y])
    reader = SentenceReader(landmarks)
    values, vectors = np.linalg.eigh(_between(reader))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    kernels = list(reader.read(texts))
    sentences, likest = [rows @ root for rows in kernels], [rows.max(axis=1).argmax() for rows in kernels]
    clean = [rows for rows, y in zip(sentences, labels) if not y]
    toxic = [rows for rows, y in zip(sentences, labels) if y]
    picked = [i for i, y in zip(likest, labels) if y]
    for _ in range(4):
        rows = np.concatenate([np.array([r[i] for r, i in zip(toxic, picked)]).reshape(-1, len(landmarks)), *clean])
        weights, bias = fit_machine(rows, np.arange(len(rows)) < len(toxic))
        picked = [int((r @ weights).argmax()) for r in toxic]
    margins = np.array([(r @ weights).max() for r in sentences]) + bias
    slope, offset = _calibrate(margins, labels)
    return ToxicityModel(landmarks, (root @ weights).astype(np.float32), bias, slope, offset)


def _between(reader: SentenceReader) -> np.ndarray:
    own = kernel_rows(reader.landmarks, reader.landmarks, reader.scale).astype(np.float64)
    return (own + own.T) / 2


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of being toxic, given the margin."""
    x, w = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * w)
    return float(max(w[0], 1e-3)), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_docs: int, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``fit_docs`` labelled documents, half of them toxic if there are enough."""
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_docs // 2) for y in (0, 1)]
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").orderBy("doc_id").collect()
    return [r.text for r in rows], [r.label for r in rows]


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_docs: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", carry: Sequence[str] = ()) -> DataFrame:
    """Score every document for toxicity after learning from ``labels`` (id and 0 or 1).

    Returns ``doc_id``, ``score`` from 0 to 1 (0.5 and above means toxic) and the columns that
    ``carry`` names. The machine is fitted
    on at most ``fit_docs`` labelled documents, drawn by a hash of the id; everything else reads
    whole texts where they lie, without a shuffle. Null and empty texts count as one sentence
    without words. Labels that are null or have no document are ignored; without any toxic or any clean
    label all scores are 0. Every row gets a row, whatever its id.
    """
    sample, known = labelled_sample(docs, labels, fit_docs, id_col, text_col, label_col)
    model = fit_toxicity(sample, known) if 0 < sum(known) < len(known) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scorer():
        own = shared.value
        reader = _reader(own.landmarks) if own else None
        return lambda texts: [pa.array(own.scores(reader, texts) if own else [0.0] * len(texts), pa.float64())]

    return map_texts(docs, scorer, "score double", id_col, text_col, carry)


_readers: dict[tuple[str, ...], SentenceReader] = {}


def _reader(landmarks: list[str]) -> SentenceReader:
    """The reader for some landmarks, kept for the tasks that follow in this process."""
    if tuple(landmarks) not in _readers:
        _readers.clear()
        _readers[tuple(landmarks)] = SentenceReader(landmarks)
    return _readers[tuple(landmarks)]
