"""Documents as files of token ids: small, in document order, and open to single documents.

``write`` makes a folder with two parts:

* ``dictionary/``: one zstandard dictionary, trained on serialized id arrays.
  It makes short documents compress nearly as well as long ones.
* ``shards/part-N...``: the documents in ascending order of their ids, cut into
  files.  A file holds

      header   magic, SHA-256 of the dictionary, bytes per id
      frames   one zstandard frame per document: its ids, little-endian
      index    per document: id, whether the id is set, place and size of its frame, number of ids
      trailer  place of the index, number of documents, magic

  Spark's text writer stores them, so it runs on any file system that Spark
  can write, and retried or lost tasks leave no partial files.  It ends each
  piece with a line feed, which the places in the index take into account.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC = b"TLTOKEN1"
HEADER = "<8s32sB"
TRAILER = "<QQ8s"
INDEX = (("doc_id", "<i8"), ("known", "<u1"), ("at", "<u8"), ("size", "<u4"), ("n_tokens", "<u8"))
LINE_END = 1  # byte that the writer puts after each piece

SAMPLE_DOCS = 4_096  # documents that the dictionary is trained on, and the longest of them
SAMPLE_CHARS = 8_192
DICTIONARY_BYTES = 65_536
SHARD_CHARS = 64_000_000  # text that goes into one file
ENCODE_CHARS = 500_000  # text that is encoded at once
ENCODE_DOCS = 256  # documents that are handed to an encoding task at once
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
KNOWN_WORDS = 200_000  # words that an encoder remembers, twice
WORDS_AT_ONCE = 20_000
OTHER_SPACING = re.compile(r" (?:\s|\Z)")  # a space that no word follows
SPACE = "\u0120"  # how byte-level vocabularies write a space
READ_BYTES = 4_000_000


class Encoder:
    """Whole texts to serialized ids: little-endian, in as few bytes per id as the vocabulary needs.

    Byte-level BPE with the usual split pattern always starts a new piece at a
    single space before a word.  So for such tokenizers a word and its space
    are encoded once and then looked up; a token that starts with a space says
    where a word begins.  Texts with other spacing, and all texts of other
    tokenizers, are encoded as they are.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.id_type = np.dtype("<u2" if max(vocabulary.values(), default=0) < 1 << 16 else "<u4")
        self.end = np.array([end_id], self.id_type).tobytes()
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
            and not parts.get("normalizer")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in parts["added_tokens"]))
        self.opens_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, self.id_type).tobytes()

    def _learn(self, needed: set[str]) -> None:
        """Make sure that ``words`` holds the needed ones.

        When it is full it becomes ``older``, from where words still in use
        come back, so rare words go and frequent ones stay.
        """
        missing = needed - self.words.keys()
        if len(self.words) + len(missing) > KNOWN_WORDS:
            self.older, self.words, missing = self.words, {}, needed
        back = missing & self.older.keys()
        self.words.update(zip(back, map(self.older.__getitem__, back)))
        new = list(missing - back)
        for k in range(0, len(new), WORDS_AT_ONCE):
            part = new[k:k + WORDS_AT_ONCE]
            (ids,) = self._plain([" " + " ".join(part)])
            width = self.id_type.itemsize
            begins = (np.flatnonzero(self.opens_word[np.frombuffer(ids, self.id_type)]) * width).tolist()
            self.words.update(zip(part, (ids[a:b] for a, b in zip(begins, [*begins[1:], len(ids)])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id."""
        split = [t.split(" ") if self.by_word and not OTHER_SPACING.search(t) else [t] for t in texts]
        self._learn(set().union(*(s[1:] for s in split)))
        known = self.words.__getitem__
        return [first + b"".join(map(known, s[1:])) + self.end for first, s in zip(self._plain([s[0] for s in split]), split)]


def _serialized(texts: pa.Array, encoder: Encoder) -> Iterator[bytes]:
    """Each text's ids, encoded a bounded number of characters at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= ENCODE_CHARS:
            yield from encoder.encode(part)
            part, size = [], 0
    if part:
        yield from encoder.encode(part)


def _piece(name: str, content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([content], pa.binary())})


def _codec(kind: type, dictionary: bytes, **options):
    return kind(dict_data=zstandard.ZstdCompressionDict(dictionary), **options) if dictionary else kind(**options)


def train_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary for short documents, from a bounded sample chosen by hash; empty if there is no text.

    The sample has at most ``SAMPLE_DOCS`` documents of at most
    ``SAMPLE_CHARS`` characters.  It decides on sizes only, never on contents.
    """
    sample = docs.where(F.length("text").between(1, SAMPLE_CHARS)).orderBy(F.xxhash64("doc_id", "text")).limit(SAMPLE_DOCS)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition, end_id)
        samples = [ids for b in batches for ids in _serialized(b["text"], encoder)]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:  # too few samples: their own bytes serve as the dictionary
            content = b"".join(samples)[-DICTIONARY_BYTES:]
        yield _piece("content", content)

    with _few_at_once(docs.sparkSession):
        return bytes(sample.repartition(1).mapInArrow(train, "content binary").first()["content"])


@contextmanager
def _few_at_once(spark: SparkSession) -> Iterator[None]:
    """Let jobs run inside hand texts to Python in small batches, since each core holds a batch on both sides."""
    given = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(ENCODE_DOCS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, given)


def _store(pieces: DataFrame, path: str) -> None:
    """Write binary rows as they are, a file per partition."""
    pieces.select(F.col(pieces.columns[0]).cast("string")).write.option("compression", "none").option(
        "maxRecordsPerFile", 0).text(path)


def write(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode every whole text with a tokenizer and store the ids under ``path``, which must not exist yet.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are not
    stored.  ``definition`` is the tokenizer's JSON text.  Each document ends
    with ``end_id``, so a NULL or empty text has that id alone.  Rows with a
    NULL id come first; rows that repeat an id are all stored, by text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, definition, end_id)
    _store(spark.createDataFrame([(bytearray(dictionary),)], "content binary").coalesce(1), f"{path}/dictionary")
    digest = hashlib.sha256(dictionary).digest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _codec(zstandard.ZstdCompressor, dictionary, level=3)
        encoder = Encoder(definition, end_id)
        width = encoder.id_type.itemsize
        header = struct.pack(HEADER, MAGIC, digest, width)
        yield _piece("piece", header)
        at, index = len(header) + LINE_END, []
        for batch in batches:
            frames = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _serialized(batch["text"], encoder), strict=True):
                frames.append(compressor.compress(ids))
                index.append((doc_id or 0, doc_id is not None, at, len(frames[-1]), len(ids) // width))
                at += len(frames[-1])
            yield _piece("piece", b"".join(frames))
            at += LINE_END
        table = np.array(index, list(INDEX))
        yield _piece("piece", table.tobytes() + struct.pack(TRAILER, at, len(table), MAGIC))

    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-chars // SHARD_CHARS))
    in_order = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    with _few_at_once(spark):
        _store(in_order.mapInArrow(encode, "piece binary"), f"{path}/shards")


class Shard:
    """One file of documents, read by seeking: the index first, then single frames."""

    def __init__(self, file: BinaryIO, dictionary: bytes):
        self.file = file
        magic, digest, width = struct.unpack(HEADER, self._read(0, struct.calcsize(HEADER)))
        end = file.seek(0, io.SEEK_END) - LINE_END - struct.calcsize(TRAILER)
        index_at, count, closing = struct.unpack(TRAILER, self._read(end, struct.calcsize(TRAILER)))
        if magic != MAGIC or closing != MAGIC:
            raise ValueError("not a whole file of token ids")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        self.index = np.frombuffer(self._read(index_at, end - index_at), list(INDEX), count)
        self.id_type = f"<u{width}"
        self.frames = _codec(zstandard.ZstdDecompressor, dictionary)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document in one row of the index."""
        entry = self.index[row]
        return np.frombuffer(self.frames.decompress(self._read(int(entry["at"]), int(entry["size"]))), self.id_type)

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if the file doesn't hold it."""
        rows = np.flatnonzero((self.index["doc_id"] == doc_id) & (self.index["known"] == 1))
        return self.ids(rows[0]) if len(rows) else None


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    files = spark.read.format("binaryFile").load(f"{path}/dictionary").where("length > 0")
    return bytes(files.first()["content"])[:-LINE_END]


def _per_shard(spark: SparkSession, path: str, rows: Callable[[Shard], Iterator[dict]], schema: str) -> DataFrame:
    """What ``rows`` gives for every file, with the file's number as ``shard``."""
    dictionary = read_dictionary(spark, path)
    files = spark.read.format("binaryFile").load(f"{path}/shards").where("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("shard"), "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch["shard"].to_pylist(), batch["content"]):
                for part in rows(Shard(pa.BufferReader(content.as_buffer()), dictionary)):
                    size = len(next(iter(part.values())))
                    yield pa.RecordBatch.from_pydict({"shard": pa.array([number] * size, pa.int64()), **part})

    return files.mapInArrow(read, f"shard long, {schema}")


def _documents(shard: Shard) -> Iterator[dict]:
    index = shard.index
    before = np.cumsum(index["n_tokens"]) - index["n_tokens"]
    group = np.cumsum(index["n_tokens"]) * 4 // READ_BYTES
    for rows in np.split(np.arange(len(index)), np.flatnonzero(np.diff(group)) + 1):
        yield {
            "doc_id": pa.array(index["doc_id"][rows].copy(), pa.int64(), mask=index["known"][rows] == 0),
            "before": pa.array(before[rows].astype("int64")),
            "n_tokens": pa.array(index["n_tokens"][rows].astype("int64")),
            "ids": pa.array([shard.ids(r).astype("<u4").tobytes() for r in rows], pa.binary()),
        }


def read(spark: SparkSession, path: str) -> DataFrame:
    """All documents: ``doc_id``, ``start`` (ids of the documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are unsigned 32-bit little-endian integers.
    """
    documents = _per_shard(spark, path, _documents, "doc_id long, before long, n_tokens long, ids binary")
    total = lambda shard: iter([{"total": pa.array([int(shard.index["n_tokens"].sum())])}])
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = _per_shard(spark, path, total, "total long").select(
        "shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return documents.join(F.broadcast(starts), "shard").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")
