"""Token ids of whole texts and the texts that ids stand for, also where a text has no place to split.

Tokenizers cut texts into words and merge the characters of each word on their own. Long compounds,
scripts without spaces, encoded data or damaged pages give words of any length. A long word is encoded
in pieces at the same time, which are then joined in pairs.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickerpulse.llm.texts import map_texts
from tickerpulse.llm.token_records import Encoder

#: Words with more characters are encoded in pieces of at most half this length.
LONG = 16


class WordEncoder:
    """The ids that merging pairs of symbols gives for a word, put together from its pieces."""

    def __init__(self, definition: dict):
        bare = definition | {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        self.suffix = bare["model"].get("end_of_word_suffix") or ""
        inner = bare | {"model": bare["model"] | {"end_of_word_suffix": None}}
        self.ending, self.inner = Tokenizer.from_str(json.dumps(bare)), Tokenizer.from_str(json.dumps(inner))
        self.symbols = {i: t for t, i in self.ending.get_vocab().items()}

    def _ids(self, texts: list[str], ending: bool) -> list[list[int]]:
        return [e.ids for e in (self.ending if ending else self.inner).encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, word: str, piece: int) -> list[int]:
        """Cut ``word`` in halves down to ``piece`` characters, encode all at once and join neighbours."""
        n = 1
        while len(word) > n * piece:
            n *= 2
        cuts = [len(word) * i // n for i in range(n + 1)]
        parts = [word[a:b] for a, b in zip(cuts, cuts[1:])]
        level = self._ids(parts[:-1], ending=False) + self._ids(parts[-1:], ending=True)
        while len(level) > 1:
            last = len(level) - 2
            level = [self.join(level[i], level[i + 1], ending=i == last) for i in range(0, len(level), 2)]
        return level[0]

    def join(self, left: list[int], right: list[int], ending: bool) -> list[int]:
        """The ids of two neighbouring pieces together; ``ending`` if the word ends with ``right``.

        Encodes a growing window around the join again, until it begins with the token that the left
        side has there and ends with that of the right side. A list of ids is what merging gives
        exactly if this holds for every two neighbours in it, so the rest of both sides stands.
        """
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            text = "".join(map(self.symbols.__getitem__, a + b))
            if ending and whole_right:
                window, = self._ids([text.removesuffix(self.suffix)], ending=True)
            else:
                window, = self._ids([text], ending=False)
            if (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            size *= 2


class Codec(Encoder):
    """Ids of texts and back, the same as the tokenizer of a JSON definition gives."""

    def __init__(self, definition: str, long: int = LONG):
        parts = json.loads(definition)
        self.long, self.unsplit, self.by_pieces = long, re.compile(rf"\S{{{long + 1}}}"), WordEncoder(parts)
        added = parts["added_tokens"]
        self.added = {t["content"]: t["id"] for t in added}
        self.fixed = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        # Tokens that take white space or letters around them into account are left to the tokenizer.
        self.plain = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.tokens = None if parts["decoder"] else [self.tokenizer.id_to_token(i) or "" for i in range(max(vocabulary.values()) + 1)]

    def _encode_unsplit(self, text: str) -> bytes:
        ids, normalizer, splitter = [], self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for part in self.fixed.split(text) if self.fixed else [text]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            for word, _ in splitter.pre_tokenize_str(part) if splitter else [(part, None)]:
                ids += self.by_pieces.encode(word, self.long // 2 if len(word) > self.long else len(word))
        return np.array(ids, self.dtype).tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        apart = [self.plain and bool(self.unsplit.search(t)) for t in texts]
        short = iter(super()._encode([t for t, own in zip(texts, apart) if not own]))
        return [self._encode_unsplit(t) if own else next(short) for t, own in zip(texts, apart)]

    def _learn(self, new: set[str]) -> None:
        long = {w for w in new if len(w) > self.long}
        self.words.update((w, self._encode_unsplit(w)) for w in long)
        super()._learn(new - long)

    def encode_ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.frombuffer(ids, self.dtype).astype("<u4") for ids in self.encode(texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included. Without a decoder that is the tokens between spaces."""
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def codec(definition: str) -> Codec:
    """The codec for a tokenizer's JSON definition, kept with the words it knows for the tasks that follow."""
    return Codec(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text and decode it again: ``doc_id``, ``ids`` (4 bytes each, little-endian) and ``decoded``.

    No special tokens are added; those that a text spells out count as such. Null texts are empty
    and have no ids. Each row gives a row, also those that share an id or have none.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        own = codec(definition.value)

        def run(texts: list[str]) -> list[pa.Array]:
            ids = own.encode_ids(texts)
            return [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(own.decode, ids), pa.string())]

        return run

    return map_texts(docs, prepare, "ids binary, decoded string", id_col, text_col)
