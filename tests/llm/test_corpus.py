"""Leaks, quality, mixing, token counts, chat texts and pages, on small rows
made up for the tests."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.benchmark_leaks import benchmark_matches
from mercato.llm.chat_format import format_conversations, loss_text, parse_conversation
from mercato.llm.main_text import extract_main_text, main_text
from mercato.llm.quality import features, score_documents, train
from mercato.llm.source_mixing import first_count, mix_sources, poisson_steps, source_rates
from mercato.llm.token_lengths import TokenCounter, length_histogram, limit_totals, token_counts


def test_items_are_found_in_documents_of_any_length(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(random.choices(words, k=random.randint(15, 60)))) for i in range(30)]
    docs, expected = [], set()
    for i in range(60):
        filler = [" ".join(random.choices(words, k=random.choice([5, 300, 8000]))) for _ in range(2)]
        docs.append((i, f"{filler[0]} {items[i // 2][1].upper() if i % 2 else ''} {filler[1]}"))
        if i % 2:
            expected.add((i, i // 2))
    docs += [(100, None), (101, "")]
    found = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"),
    ).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected
    assert all(row.containment >= 0.8 for row in found)


def test_items_of_few_words_are_found(spark):
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(words[50 * i : 50 * i + 5 + i % 4])) for i in range(60)]
    found = benchmark_matches(
        spark.createDataFrame([(1, " ".join(words)), (2, "w1 w0")], "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, i) for i in range(60)]


def test_quality_on_held_out_documents(spark):
    random.seed(4)
    rows = []
    for i in range(1500):
        bad = random.random() < 0.3
        words = [f"w{random.randrange(300)}" for _ in range(60)] + (["rubbish"] if bad else [])
        rows.append((i, " ".join(words), "s", None, bad))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, rejected boolean")
    model = train(table.drop("rejected"), table.where("doc_id < 1000").select("doc_id", "rejected"))
    found = {row.doc_id: row.rejected for row in score_documents(table, model).collect()}
    assert np.mean([found[i] == bad for i, _, _, _, bad in rows if i >= 1000]) > 0.98


def test_quality_without_labels_rejects_nothing(spark):
    table = spark.createDataFrame([(1, None, None, None), (2, "x", "s", "l")], "doc_id long, text string, source string, lang string")
    model = train(table, spark.createDataFrame([], "doc_id long, rejected boolean"))
    assert not any(row.rejected for row in score_documents(table, model).collect())
    assert score_documents(table.limit(0), model).count() == 0
    assert len(list(features([None, "", "a"]))) == 3


def test_poisson_replication_reaches_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", "own") for i in range(20_000)]
    table = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, source string, copy string")
    weights = {"big": 0.5, "small": 0.5}
    rates = {r.source: r.rate for r in source_rates(table, "source", F.length("text"), weights).collect()}
    assert rates["small"] == pytest.approx(5.0, rel=1e-3)
    mixed = mix_sources(table, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10_000, rel=0.05) and counts["big"] == pytest.approx(10_000, rel=0.05)
    assert mixed.exceptAll(mix_sources(table, weights)).count() == 0
    steps = poisson_steps(2.5)
    assert steps[3] == pytest.approx(sum(math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(4)))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer vocabulary")
def test_limit_totals_equal_sums_over_documents(spark):
    random.seed(6)
    rows = [(" ".join(["word"] * random.randrange(30)),) for _ in range(200)] + [(None,)]
    counted = token_counts(spark.createDataFrame(rows, "text string"))
    lengths = [row.n_tokens for row in counted.collect()]
    for row in limit_totals(length_histogram(counted)).collect():
        limit = row.context_limit
        assert row.n_longer == sum(n > limit for n in lengths)
        assert row.tokens_within == sum(min(n, limit) for n in lengths)
        assert row.documents_share == pytest.approx(np.mean([n <= limit for n in lengths]))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer vocabulary")
def test_long_white_space_counts_as_its_parts_do():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        counter = TokenCounter(file.read())
    for text in (" " * 20_000, "a" + "\n" * 20_000 + "b", f"one {' ' * 15_000}two\x1c{chr(0xA0) * 12_000}\n3", "\t" * 9_999 + "x"):
        assert counter.count(text) == len(counter._split.encode_ordinary(text))
    assert counter.count("a" + " " * 2_000_000 + "b") > 2


def test_formatted_turns_read_back_exactly(spark):
    random.seed(8)
    parts = ["\\", "###", "</turn>", "\n", "b", "h", "t", "n", "é", "</tu", "rn>", "#", " assistant"]
    rows = [
        (i % 20, i, random.choice(["user", "assistant", "a\n\\n", None]), "".join(random.choices(parts, k=random.randrange(9))))
        for i in range(400)
    ] + [(21, 0, None, None)]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).select(
        "conv_id", parse_conversation(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    for row in found.collect():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy</div><article><header>By me</header><h1>Caf&eacute; &amp;
 bar</h1><p><b>One<br>two <a href="/x>y">three</a><p>Four<form>Mail</form><section class="comments"><p>First!</p></section>
</article><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_article_without_its_frame():
    assert main_text(PAGE, set()) == "Café & bar\nOne two three\nFour"
    assert main_text(None, set()) == main_text("", set()) == main_text("<p", set()) == ""


def test_low_entropy_branches_go_where_no_article_is_marked(spark):
    pages = [
        (i, f"http://a.example/{i}", f"<body><div class=top>Welcome to us</div><div class=body><p>Story {i}</p></div></body>")
        for i in range(8)
    ] + [(100, None, None), (101, "no host", "<p>x &lt; y</p>")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {**{i: f"Story {i}" for i in range(8)}, 100: "", 101: "x < y"}


@pytest.mark.parametrize("wrapper", [
    'div style="overflow: hidden"', 'div aria-hidden="false"', "div data-hidden=1 title='role=menu'", 'div class="has-sidebar"',
    'div class="no-sidebar wide"', 'div class="layout sidebar-left"', 'main class="with-sidebar"',
])
def test_wrappers_do_not_hide_their_article(wrapper):
    tag = wrapper.split()[0]
    assert main_text(f"<body><{wrapper}><article class='post category-social'><p>Story</article></{tag}>", set()) == "Story"


def test_hidden_elements_and_comments_of_an_article_go():
    page = "<article><p>Story<p hidden>No<p HIDDEN=''>No</p><div class=comments><article><p>First!</article></div></article>"
    assert main_text(page, set()) == "Story"
    assert main_text("<div class=has-sidebar><p>Story</div><div class=sidebar><p>More</div>", set()) == "Story"


def test_repeated_blocks_go_inside_marked_articles(spark):
    page = "<main><div>Read our terms</div><p>Members save money</p><p>Story {0}</p><p>More of {0}</p></main>"
    pages = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)]
    pages += [(i, f"http://b.example/{i}", "<article><p>One story</p><p>at many addresses</p></article>") for i in range(10, 18)]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    expected = {i: f"Story {i}\nMore of {i}" for i in range(8)} | {i: "One story\nat many addresses" for i in range(10, 18)}
    assert {row.page_id: row.text for row in found} == expected


def test_small_sources_reach_their_weight(spark):
    rows = [(i, "x" * 10, "big" if i >= 5 else "small") for i in range(10_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"big": 0.5, "small": 0.5})
    counts = {row.source: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(5000, rel=0.05) and counts["big"] == pytest.approx(5000, rel=0.05)
    assert np.searchsorted(poisson_steps(1e5), 0.5) + first_count(1e5) == pytest.approx(1e5, abs=1)


def test_topics_in_class_names_and_shared_headings_stay(spark):
    parts = "<p class='related-work'>Older work</p><section class='search-engines'><p>Engines</p></section>"
    ads = "<div class='related-posts'><p>Elsewhere</p></div><div class=ad>Buy</div>"
    assert main_text(f"<article><h1>Title</h1>{parts}{ads}</article>", set()) == "Title\nOlder work\nEngines"
    pages = [
        (i, "https://site.example/", f"<article><h1>Weekly report</h1><p>Week {i}</p><h2>Read on</h2><p>Our archive</p></article>")
        for i in range(8)
    ]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {i: f"Weekly report\nWeek {i}" for i in range(8)}
