"""Token files give back what the tokenizer says, document by document."""

import glob
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from ticklake.llm import jobs, token_files

# Made up for the test: nulls, empty and long texts, repeated rows and ids, and a column that clashes.
ROWS = [(5, "five words are in here", 1), (None, "no id", 2), (3, None, 3), (4, "", 4), (9, "long text \n" * 40_000, 5),
        (7, "same", 6), (7, "same", 6), (7, "other é 漢字", 7), (-2, "\x00\r\n\udcff".encode("utf-8", "ignore").decode(), 8)]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER).read_text(encoding="utf-8")


def expected(rows, tokenizer):
    start, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return out


def test_round_trip_of_odd_rows(spark, scratch, definition):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, shard int")
    token_files.write(docs, f"{scratch}/ids", definition)
    got = [(r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for r in token_files.read(spark, f"{scratch}/ids").orderBy("start").collect()]
    assert got == expected([r[:2] for r in ROWS], Tokenizer.from_str(definition))


def test_words_met_before_get_the_ids_of_whole_texts(definition, monkeypatch):
    """All kinds of white space, contractions, scripts and special tokens; made up for the test."""
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 40)
    parts = ["a", "it's", " 's", "\n", "\n\n", "\t", "\u00a0", "\u3000x", "é漢", "12", "--", "<|endoftext|>", "", " ", "\u0120", "🙂", "\r\n"]
    draw = np.random.default_rng(1)
    texts = [" ".join(draw.choice(parts, n)) for n in range(12) for _ in range(60)] + ["".join(draw.choice(parts, 9)) for _ in range(90)]
    encoder, tokenizer = token_files.Encoder(definition, 0), Tokenizer.from_str(definition)
    assert encoder.by_word
    for some in np.array_split(np.array(texts, object), 40):
        for text, ids in zip(some, encoder.encode(some.tolist()), strict=True):
            assert np.frombuffer(ids, "<u2").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], text


def test_empty_table(spark, scratch, definition):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/ids", definition)
    assert token_files.read(spark, f"{scratch}/ids").count() == 0


def test_tasks_take_in_few_documents_at_once(spark, scratch, definition):
    """Memory doesn't grow with the session's batch size.  A file has one piece per batch, with a line feed after it."""
    before = spark.conf.get(token_files.BATCH_ROWS)
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('made up text ', id) AS text")
    token_files.write(docs, f"{scratch}/ids", definition)
    dictionary = token_files.read_dictionary(spark, f"{scratch}/ids")
    for name in glob.glob(f"{scratch}/ids/shards/part-*"):
        with open(name, "rb") as file:
            index = token_files.Shard(file, dictionary).index
        ends = np.flatnonzero(index["at"][1:] != index["at"][:-1] + index["size"][:-1]) + 1
        assert max(len(piece) for piece in np.split(index, ends)) <= token_files.ENCODE_DOCS
    assert spark.conf.get(token_files.BATCH_ROWS) == before


def test_single_documents_by_index(spark, scratch, sf001, definition):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    token_files.write(docs, f"{scratch}/ids", definition)
    dictionary = token_files.read_dictionary(spark, f"{scratch}/ids")
    text = docs.where("doc_id = 123").first()["text"]
    found = []
    for name in glob.glob(f"{scratch}/ids/shards/part-*"):
        with open(name, "rb") as file:
            found.append(token_files.Shard(file, dictionary).find(123))
            with pytest.raises(ValueError, match="another dictionary"):
                token_files.Shard(file, b"x")
    (ids,) = [f for f in found if f is not None]
    tokenizer = Tokenizer.from_str(definition)
    assert tokenizer.decode(ids[:-1].tolist()) == text and ids[-1] == 0


def test_job_equals_tokenizer(spark, sf001, definition):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = jobs.token_ids(spark, sf001).orderBy("start").collect()
    assert [tuple(r) for r in got] == [(*r[:3], zlib.crc32(r[3])) for r in expected(rows, Tokenizer.from_str(definition))]
