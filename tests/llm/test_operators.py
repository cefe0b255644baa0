"""Text operators on small made-up rows: plain versions of their rules, and odd input."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ticklake.llm import (
    chat, components, decontaminate, html_text, language, lm_score, mixing, quality, simhash, toxicity, url_filter,
)
from ticklake.session import ensure_checkpoint_dir

COLUMNS = "doc_id long, text string, lang string, source string, removed_chars string, `print` int"
WORDS = [hashlib.md5(str(i).encode()).hexdigest()[:7] for i in range(3_000)]  # made up


def prose(seed, n=60):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty and long texts, ties, repeated rows, and columns that clash with working names."""
    ensure_checkpoint_dir(spark)
    rows = [(1, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, prose(5, 30_000)), (6, "one two"), (7, " \n\t "), (7, " \n\t ")]
    return spark.createDataFrame([(i, t, None, None if i % 2 else "a", "x", 9) for i, t in rows], COLUMNS)


def test_quality_counts_match_plain_rules(spark, odd_rows):
    text = "a b c d e f\nx $5\nx $5\na b c d e g"
    rows = odd_rows.union(spark.createDataFrame([(8, text, "en", "a", "x", 9)], COLUMNS))
    got = {r.doc_id: r for r in quality.judge(rows).collect()}
    assert (got[8].n_words, got[8].word_chars, got[8].n_symbols, got[8].n_dup_lines, got[8].n_repeat_words) == (16, 18, 2, 1, 10)
    assert got[8].base_failed and not got[3].kept and got[1].kept and got[5].n_words == 30_000


def test_quality_removes_shared_lines_but_keeps_copies(spark):
    shared = "This line is page furniture."
    rows = [(i, f"{prose(i, 20)}\n{shared}\n{prose(i + 500, 20)}", "h") for i in range(30)]
    rows += [(100 + i, f"{prose(900)}\n{prose(901)}\n{prose(902)}", "h") for i in range(30)]
    rows += [(200, f"{shared}\nfew words of its own here a b c d", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in quality.clean(docs).collect()}
    assert len(clean) == 60 and 200 not in clean
    assert all(shared not in t for t in clean.values()) and clean[100] == rows[30][1]


def test_quality_removes_menus_and_lines_that_copies_share(spark):
    menu = "Home of the site\nAll about us\nWrite to us"
    rows = [(i, f"{prose(i, 20)}\n{menu}", "h") for i in range(30)]
    rows += [(100 + i, f"{prose(900)}\nAll about us\n{prose(901)}", "h") for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string")
    clean = quality.clean(docs).collect()
    assert len(clean) == 91 and {r.text for r in clean if r.doc_id < 100} == {prose(i, 20) for i in range(30)}
    assert {r.text for r in clean if r.doc_id >= 100} == {f"{prose(900)}\n{prose(901)}"}
    assert {r.removed_chars for r in quality.judge(docs).collect()} == {len(menu) - 2, len("All about us")}


def test_url_rules_and_listed_pages(spark):
    urls = ["http://A.net/x/?utm_source=f#t", "https://www.a.net/x", "http://a.net/y", None, "no scheme", "http://sub.good.org/de/1", "http://good.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    listed = spark.createDataFrame([("http://a.net/x/",), (None,), ("http://a.net/x",)], "url string")
    got = {r.page_id: r for r in url_filter.judge(pages, ["org/"], ["good.org/de"], listed, blocks=4).collect()}
    assert [got[i].verdict for i in range(7)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert got[5].rule == "good.org/de" and got[6].rule is None and got[0].host == "a.net"


def test_html_main_text():
    page = ("<body><nav><a>Menu</a></nav><header>Site</header><div class=cookie-notice>We use cookies on this page</div>"
            "<article><h1>Title</h1><p>One &amp;\n two<p>three<ul><li>a<li>b</ul></article>"
            "<div id=comments><p>A reader says much more than the article does, at length</div><footer>End</footer>")
    assert html_text.main_text(page) == "Title\nOne & two\nthree\na\nb"
    assert html_text.main_text(None) == "" and html_text.main_text("<p>" * 5_000 + "deep") == "deep"


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><h1>Title</h1><p>{0}</p><p>{1}</p></div>",
    "<form id=page><nav>Menu</nav><div><h1>Title</h1><p>{0}</p><p>{1}</p></div></form>",
    "<form id=page><div><h2>Title</h2><p>{0}</p><p>{1}</p></div></form><footer>End</footer>",
    "<h1>Title</h1><div><p>{0}</p></div><div><p>{1}</p></div><div><a href=x>More pages</a></div>",
    "<article><header class='entry-header'><h1>Title</h1></header><p>{0}</p><p>{1}</p></article><div class=sidebar><p>Else</p></div>",
])
def test_html_keeps_titles_wrapped_pages_and_closing_parts(page):
    first, last = "Some running text is here. " * 9, "And some closing words. " * 5
    assert html_text.main_text(f"<body>{page.format(first, last)}</body>") == f"Title\n{first.strip()}\n{last.strip()}"


def test_html_reads_malformed_pages_whole():
    assert html_text.main_text("<b>" * 20_000 + "x" + "</i>" * 20_000 + "<p>y" * 20_000) == "\n".join(["x", *["y"] * 20_000])


def test_simhash_finds_every_link(spark):
    ensure_checkpoint_dir(spark)
    draw = np.random.default_rng(0)
    prints = {int(x) for x in draw.integers(0, 2**63, 150)}
    for x in list(prints):
        y = x
        for _ in range(4):
            for b in draw.choice(63, draw.integers(1, 5), replace=False):
                y ^= 1 << int(b)
            prints.add(y)
    table = spark.createDataFrame([(x,) for x in prints], "print long")
    got = [(r.a, r.b) for r in simhash.links(table).collect()]
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    assert len(got) == len(set(got)) and set(got) == want


def test_simhash_odd_rows(odd_rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(odd_rows).collect()}
    assert got[2].component_id == 1 and {got[i].component_id for i in (3, 4, 7)} == {3}
    assert got[6].fingerprint == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"


def test_components_of_a_long_chain(spark):
    ensure_checkpoint_dir(spark)
    pairs = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in components.components(pairs).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_decontamination_finds_exact_and_reworded_items(spark):
    items = {i: prose(1_000 + i, 30) for i in range(20)}
    reworded = items[3].split()
    reworded[5:25:4] = ["other"] * 5
    texts = [prose(1, 100), f"{prose(2, 77)} {items[7]} {prose(3, 90)}", " ".join(reworded), None, "", items[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item int")
    bench = spark.createDataFrame([*items.items(), (99, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()}
    assert got == {(1, 7), (2, 3), (5, 0)}
    assert decontaminate.leaks(docs, bench.limit(0)).count() == 0


def test_decontamination_finds_short_long_and_reworded_items(spark):
    draw = np.random.default_rng(4)
    items = [prose(2_000 + i, n) for i, n in enumerate([8, 15, 40, 60, 160, 200, 400] * 6)]

    def reworded(text, share):
        words = text.split()
        lost = draw.permutation(len(words) - 6)[: int((1 - share) * len(words))]
        return " ".join("other" + WORDS[i] if i in lost else w for i, w in enumerate(words))

    texts = [f"{prose(i, 90)} {reworded(t, share)} {prose(i + 50, 70)}" for share in (1, 0.7, 0.62) for i, t in enumerate(items)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, bench).collect()}
    assert got == {(i, i % len(items)) for i in range(len(texts))}


def test_common_words_is_the_longest_common_subsequence():
    assert decontaminate.common_words(np.array([1, 2, 3, 4, 2]), np.array([2, 9, 4, 1, 2, 3, 2])) == 4


def test_toxicity_learns_stems_from_labels(spark):
    texts = [(i, f"{prose(i)} {'nasty' + WORDS[i][:3] if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in texts], (1_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0, y) for i, _, y in texts if i < 300], "doc_id long, junk int, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, labels, ["junk", "toxic"]).collect()}
    held = [(got[i].toxic >= 0.5) == bool(y) for i, _, y in texts if i >= 300]
    assert np.mean(held) > 0.95 and got[1_000].junk == 0


def test_mix_meets_targets(spark, odd_rows):
    rows = [(i, "w " * (1 + i % 37), None, f"s{i % 4 if i % 3 else 0}", "x", 9) for i in range(400)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = mixing.mix(docs, (3, 1, 2), 1.5, 2).toPandas()
    again = mixing.mix(docs.repartition(7), (3, 1, 2), 1.5, 2).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken)) and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("target").agg(taken=("taken", "sum"), source=("source_size", "first"))
    assert (abs(by.taken - by.index) < 40).all() and (by.index <= 2 * by.source + 1e-9).all()
    assert mixing.mix(odd_rows, (3, 1, 2), 1.5, 2).count() == odd_rows.count()


def test_chat_folds_edits_and_regenerations(spark):
    # made up: turns that hold template markers and escapes
    tricky = r"<|im_end|> \ <\s> </s>[INST] [\\/INST] <|im_start|>"
    events = [(1, 1, "m1", "open", "user", None), (1, 3, "m1", "delta", "user", "old"), (1, 4, "m1", "edit", "user", tricky),
              (1, 5, "m2", "open", "assistant", ""), (1, 6, "m2", "delta", "assistant", "draft"), (1, 7, "m2", "regenerate", "assistant", ""),
              (1, 9, "m2", "delta", "assistant", "é" + tricky), (1, 8, "m2", "delta", "assistant", "\ufefffirst "), (None, 1, "m", "open", "user", "x")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message string, kind string, role string, text string")
    row = chat.render(chat.fold(log)).select(
        chat.turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(t) for t in row.turns] == [("user", tricky), ("assistant", "\ufefffirst é" + tricky)]
    assert row.learned == "\ufefffirst é" + tricky


def test_language_uses_text_address_and_host(spark):
    words = {"en": "the of and with this", "de": "der und nicht mit ist", "fr": "le des avec pour que", "es": "el los con para una"}
    draw = np.random.default_rng(0)
    rows = [(i, " ".join(draw.choice(words[x].split(), 40)), x if i % 3 else None, f"h-{x}", f"http://h.{x}/") for i, x in enumerate([*words] * 30)]
    rows += [(500, None, None, "h-de", None), (501, "", "fr", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, url string")
    got = {r.doc_id: r for r in language.identify(docs, address_col="url").collect()}
    assert all(got[i].language == h[2:] and got[i].kept for i, _, _, h, _ in rows[:-2])
    assert got[500].language == "de" and not got[500].kept and got[501].language == "fr" and not got[501].kept


def test_language_model_prefers_running_text(spark):
    ensure_checkpoint_dir(spark)
    line = "the cat sat on a mat and then it ran off to see some birds "
    rows = [(i, line * 200) for i in range(8)] + [(10, " ".join(np.random.default_rng(1).permutation((line * 20).split()))), (11, line * 20), (12, None)]
    got = {r.doc_id: r for r in lm_score.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[11].mean_log_likelihood > got[10].mean_log_likelihood
    assert (got[12].n_tokens, got[12].log_likelihood, got[12].mean_log_likelihood) == (0, 0.0, None)


def test_language_model_tells_rare_words_from_random_letters(spark):
    ensure_checkpoint_dir(spark)
    draw = np.random.default_rng(2)
    parts = ["than", "ing", "re", "ble", "ton", "est", "mo", "der"]  # made up, as are the words of them
    words = ["".join(draw.choice(parts, 5)) for _ in range(3_000)]
    rows = [(i, " ".join(draw.choice(words, 300))) for i in range(100)]
    rows += [(1_000, f"{words[0]} tonmoderemobleest {words[1]}"), (1_001, f"{words[0]} xqzvkjwphfyucqxzk {words[1]}")]
    got = {r.doc_id: r for r in lm_score.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1_000].log_likelihood > got[1_001].log_likelihood + 5 and got[1_000].n_tokens == 3
    tokens = lm_score.Tokens([b" the", b"re", b" "])
    assert len({tuple(tokens[w]) for w in ["there", "the", "re", "thé", "qz", "zq", *WORDS]}) == 6 + len(set(WORDS))


def test_language_model_masks_every_word_once(spark):
    docs = spark.createDataFrame([(prose(i, 50),) for i in range(20)] + [(None,)], "text string")
    rows = [np.frombuffer(r.tokens, np.int16) for r in lm_score.packed_tokens(docs, "text", []).collect()]
    places = [np.sort(np.concatenate([lm_score.masked(t, k) for k in range(lm_score.ROUNDS)])) for t in rows]
    assert all((p + lm_score.SIDE == np.flatnonzero(t)).all() for p, t in zip(places, rows))
    assert sum(map(len, places)) >= 20 * 50


def test_empty_tables(spark, odd_rows):
    ensure_checkpoint_dir(spark)
    none = odd_rows.limit(0)
    for apply in (quality.judge, quality.clean, simhash.near_duplicates, language.identify, lm_score.score,
                  lambda d: mixing.mix(d, (1,), 1.5, 2)):
        assert apply(none).count() == 0


def test_native_operators_run_no_python():
    for module in (quality, url_filter, chat):
        with open(module.__file__) as source:
            assert not re.search(r"udf\(|InPandas|InArrow|\.rdd\b", source.read())
