"""Token ids in binary record files with an index, for training jobs that read in random order.

A file is a sequence of records, each made of

* the length of the data in bytes, 8 bytes, little-endian,
* the masked checksum of these 8 bytes, 4 bytes,
* the data: one document's token ids, 2 bytes each, or 4 if the vocabulary needs them,
* the masked checksum of the data, 4 bytes.

The index is a Parquet table that says where each document's record lies.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import filterfalse
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerpulse.llm.texts import id_and_text
from tickerpulse.sources.store import TableStore

#: ASCII punctuation between a letter or digit and white space. An apostrophe may belong to the word.
_MARKS = re.compile(r"[!-&(-/:-@[-`{-~](?<=[^\W_].)[!-&(-/:-@[-`{-~]*(?=\s|\Z)")
#: Words whose ids an encoder remembers before it starts a new list; the list before is kept to look up.
REMEMBERED = 300_000
#: Characters that are encoded together.
CHUNK = 1 << 20


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated by 15 bits plus a constant, so that data which holds checksums checks well too."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))])


def unframe(record: bytes) -> bytes:
    """The data of a record; raises ``ValueError`` if a checksum or the length is wrong."""
    length, length_sum = struct.unpack_from("<QI", record)
    data = record[12:-4]
    if length_sum != masked_checksum(record[:8]) or length != len(data):
        raise ValueError("damaged record length")
    if struct.unpack("<I", record[-4:])[0] != masked_checksum(data):
        raise ValueError("damaged record data")
    return data


class Encoder:
    """Token ids as little-endian bytes, the same as the tokenizer gives for whole texts.

    A tokenizer that drops white space treats each word on its own. Then only words not seen before
    are encoded, many at a time, and texts are put together from them. Texts that spell out a special
    token are encoded as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("New\n words, here ") == ids("New") + ids("words,") + ids("here")
        self.lowers = ids("New WORDS") == ids("new words")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        # For lower-case words of letters alone: they need no normalising and no search for their ends.
        parts = json.loads(definition)
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        parts |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}}
        self.letters = Tokenizer.from_str(json.dumps(parts)) if self.by_word and self.lowers and self.ends_word.any() else None
        if self.letters and self._encode(["größe", "a"]) != [np.array(e.ids, self.dtype).tobytes() for e in self.letters.encode_batch_fast(["größe", "a"], add_special_tokens=False)]:
            self.letters = None
        self.special = [t["content"].lower() if self.letters else t["content"] for t in json.loads(definition)["added_tokens"]]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        letters = [w for w in new if w.isalpha()] if self.letters else []
        for i in range(0, len(letters), 1000):
            part = letters[i:i + 1000]
            ids = np.array(self.letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.dtype)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * self.dtype.itemsize).tolist()
            data = ids.tobytes()
            self.words.update(zip(part, (data[s:e] for s, e in zip([0, *ends], ends)), strict=True))
        others = [w for w in new if w not in self.words]
        self.words.update(zip(others, self._encode(others)))

    def _split(self, text: str) -> list[str] | None:
        """Parts that the tokenizer treats on their own: words in lower case, punctuation after them.

        None if the text may hold a special token.
        """
        text = text.lower() if self.letters else text
        if any(token in text for token in self.special):
            return None
        if self.letters:
            text = _MARKS.sub(r" \g<0>", text)
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        start = 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < CHUNK:
                size += len(texts[end])
                end += 1
            chunk, start = texts[start:end], end
            if not self.by_word:
                yield from self._encode(chunk)
                continue
            plain = [t.isascii() or ("Σ" not in t and is_normalized("NFC", t)) for t in chunk]
            split = [self._split(t) if ok else None for t, ok in zip(chunk, plain)]
            if len(self.words) > REMEMBERED:
                self.earlier, self.words = self.words, {}
            new = set(filterfalse(self.words.__contains__, set().union(*filter(None, split))))
            known = new & self.earlier.keys()
            self.words.update((word, self.earlier[word]) for word in known)
            self._learn(new - known)
            for text, words in zip(chunk, split):
                yield self._encode([text])[0] if words is None else b"".join(map(self.words.__getitem__, words))


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder for a tokenizer's JSON definition, kept for the tasks that follow in this process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode documents and write them in ascending order of their ids.

    Returns the index, one row per document: ``doc_id``, ``file``, ``offset`` and ``length`` of the
    record in bytes, ``width`` of an id in bytes, ``start`` (ids of all documents before this one)
    and ``n_tokens``, the ``end_id`` after each document included. ``folder`` is a new folder that all executors
    reach, by default one under ``spark.checkpoint.dir``; the index is kept beside the files.

    Each task writes a file of its own for a range of ids. A repeated task writes another file,
    and the index names only files of tasks that succeeded. Null texts are empty and have the end
    id alone. Rows that share an id are neighbours, in order of text; rows without one come first.
    """
    store = TableStore(docs.sparkSession)
    folder = (folder or store.path("records")).rstrip("/")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    texts = id_and_text(docs, id_col, text_col)
    names = ["doc_id", "file", "offset", "length", "width", "before", "n_tokens"]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        encode = encoder(definition.value)
        end, width = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name, offset, tokens = f"{uuid.uuid4().hex}.records", 0, 0
        with files.open_output_stream(f"{path}/{name}") as out:
            for batch in (b for some in ([first], batches) for b in some):
                rows = []
                for ids in encode.encode(batch.column(1).to_pylist()):
                    record = frame(ids + end)
                    out.write(record)
                    n = len(ids) // width + 1
                    rows.append((offset, len(record), tokens, n))
                    offset, tokens = offset + len(record), tokens + n
                offsets, lengths, before, counts = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 4))
                same = lambda value, kind: pa.array([value] * len(rows), kind)
                yield pa.RecordBatch.from_arrays([batch.column(0), same(name, pa.string()), offsets, lengths,
                                                  same(width, pa.int32()), before, counts], names)

    index = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        written, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, file string, offset long, length long, "
                 "width int, before long, n_tokens long")
    index = store.save(index, "record_parts")
    in_order = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    totals = (index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
              .select("file", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("earlier")))
    return store.save(index.join(totals, "file").select(
        "doc_id", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "offset", "length", "width",
        (F.col("earlier") + F.col("before")).alias("start"), "n_tokens"), "record_index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that rows of an index name: ``doc_id``, ``start``, ``ids`` (bytes) and ``width``.

    Takes any rows of an index in any order; checks every record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                data = []
                for file, offset, length in zip(*(part.column(i).to_pylist() for i in (1, 2, 3))):
                    if file != name:
                        files, path = FileSystem.from_uri(file)
                        name, source = file, files.open_input_file(path)
                    data.append(unframe(source.read_at(length, offset)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(5), pa.array(data, pa.binary()), part.column(4)],
                                                 ["doc_id", "start", "ids", "width"])

    return index.select("doc_id", "file", "offset", "length", "width", "start").mapInArrow(
        read, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, ids binary, width int")
