"""The stages of the corpus pipeline on made-up rows: repeated ids, repeated rows, nulls and clashing columns."""

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, language string, copies int, `key` int, "
           "`row` string, copy int")
WORDS = {"en": "the of and with this that from which have been", "fr": "le des avec pour que dans une sont cette nous"}


def prose(language, seed, n=60):
    draw = np.random.default_rng(seed)
    names = ["".join(draw.choice([*"aeioubdlmnrst"], 6)) for _ in range(n)]
    return " ".join(w for pair in zip(draw.choice(WORDS[language].split(), n), names) for w in pair)


def rows_of(documents):
    return [(i, text, lang, "s", len(text or ""), "x", 7, 7, "x", 9) for i, text, lang in documents]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder whose benchmark holds the text of document 20."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose("en", 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    made = [(i, prose(x, i), x) for i, x in enumerate(["en", "fr"] * 15)]
    made += [(7, prose("en", 70), "en"), (7, prose("fr", 71), "fr")]  # other documents under the same id
    made += [(9, made[9][1], "fr"), (None, prose("en", 72), "en"), (None, None, None)]
    return spark.createDataFrame(rows_of(made), COLUMNS)


def test_language_stays_with_its_row(spark, docs, tables):
    got = corpus_pipeline.language_id(spark, docs, tables)
    assert got.columns == docs.columns
    found = got.collect()
    assert len(found) == docs.count() - 1
    assert all(("the" in r.text.split() or "of" in r.text.split()) == (r.lang == "en") for r in found)


def test_one_row_of_each_group_stays(spark, docs, tables):
    got = corpus_pipeline.near_duplicates(spark, docs, tables)
    texts = [r.text for r in got.collect()]
    assert got.columns == docs.columns and len(texts) == len(set(texts)) == docs.count() - 1


def test_only_the_leaking_row_goes(spark, docs, tables):
    more = docs.union(spark.createDataFrame(rows_of([(20, prose("en", 99), "en")]), COLUMNS))
    got = corpus_pipeline.benchmark_decontamination(spark, more, tables)
    assert got.columns == docs.columns and got.count() == more.count() - 1
    assert [r.text for r in got.where("doc_id = 20").collect()] == [prose("en", 99)]


def test_mix_takes_each_row_as_often_as_planned(spark, docs, tables):
    got = corpus_pipeline.source_mix(spark, docs, tables)
    assert got.columns == docs.columns
    words = sum(len(r.text.split()) for r in got.collect())
    everything = sum(len((r.text or "").split()) for r in docs.collect())
    assert abs(words - 1.5 * everything) <= 120
    assert got.groupBy("doc_id", "text").count().where("count > 4").count() == 0


def test_quality_keeps_columns_and_clean_rows(spark, docs, tables):
    got = corpus_pipeline.quality_rules(spark, docs, tables)
    assert got.columns == docs.columns and got.count() == docs.count() - 1


def test_empty_tables(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
