"""Page text, chat formatting and vector search on small invented inputs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.llm import chat_format, html_text, topk


def texts_of(pages, rows: list[tuple]) -> list[str]:
    return [r["main_text"] for r in html_text.main_texts(pages(rows)).orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def pages(spark):
    return lambda rows: spark.createDataFrame(rows, "page_id long, url string, html string, host string")


def test_article_without_its_surroundings(pages):
    page = (
        "<html><head><title>t</title><script>var a='</p><p>no';</script></head><body><nav><p>menu</p></nav>"
        "<div class='top ad'>buy</div><article><h1>Head&amp;line</h1><p><b>One <br>two\n three<p>x &lt; 5 < 6"
        "<aside>more</aside><div id=comments><p>first!</p></div></article><footer>end</footer></body></html>"
    )
    odd = [None, "", "plain", "<p>unclosed <b>bold", "<!-- never closed <p>x</p>", "<article></article>"]
    rows = [(i, None, h, "x") for i, h in enumerate([page, *odd])]
    expected = ["Head&line\nOne two three\nx < 5 < 6", "", "", "plain", "unclosed bold", "", ""]
    assert texts_of(pages, rows) == expected


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single no-sidebar'><p>story</p></body>",
        "<div class='layout-with-sidebar'><p>story</p><div class=sidebar>more</div></div>",
        "<div class='header-menu'><article class='post comments-open'>story</article></div>",
        "<main id=comments><div class=share><article>story<div id=comments><article>first!</article></div></article></div></main>",
    ],
)
def test_names_of_wrappers_leave_no_article_out(page):
    assert [t for r in html_text.main_regions(html_text.page_tree(page)) for t in html_text._texts(r)] == ["story"]


@pytest.mark.parametrize(
    "page",
    [
        "<article><h2 id='social-history'>story</h2></article>",
        "<article><p class='share-price'>story</p></article>",
        "<div class='site menu-open'><p>story</p></div>",
        "<header><p>Site name</p></header><p>story</p>",
        "<article><header><h1>story</h1></header></article>",
        "<div>" * 10_000 + "story" + "</div>" * 10_000,
        "<div>" * 90 + "<div class=menu>more</div>" + "<div>" * 9_000 + "story",
    ],
)
def test_names_count_for_containers_only_and_depth_does_not_matter(page):
    root = html_text.page_tree(page)
    assert [t for r in html_text.main_regions(root) for t in html_text._texts(r)] == ["story"]
    assert html_text.align(html_text.skeleton(root), html_text.skeleton(root))[0] > 1


def test_a_story_may_say_what_the_template_says(pages):
    page = "<body><div>Daily News</div><div><p>{}</p><p>story {}</p></div><div>All rights</div></body>"
    rows = [(i, "http://n.example/a", page.format("Daily News" if i == 3 else f"lead {i}", i), "x") for i in range(12)]
    assert texts_of(pages, rows)[2:4] == ["lead 2\nstory 2", "Daily News\nstory 3"]


@pytest.mark.parametrize("tag", ["<svg class='a>b' />", "<svg/>", "<svg><path/></svg>", "<title-bar>", "<template-card a=1>"])
def test_text_after_icons_and_custom_tags_stays(tag):
    tree = html_text.page_tree(f"<p>one</p>{tag}<p>two</p>")
    assert list(html_text._texts(tree)) == ["one", "two"]


def test_constant_nodes_are_template_but_copies_are_not(pages):
    def page(text: str) -> str:
        return f"<body><div>Daily News</div><div><p>{text}</p><p>and {text}</p></div><div>All rights</div></body>"

    rows = [(i, "http://news.example/a", page(f"story {i}"), "x") for i in range(12)]
    rows += [(100 + i, "http://copy.example/a", page("same"), "x") for i in range(12)]
    got = texts_of(pages, rows)
    assert got[:12] == [f"story {i}\nand story {i}" for i in range(12)]
    assert set(got[12:]) == {"Daily News\nsame\nand same\nAll rights"}


def test_articles_keep_what_they_all_say(pages):
    page = "<body><div>News</div><article><p>Same words</p><p>story {}</p></article></body>"
    rows = [(i, "http://news.example/a", page.format(i), "x") for i in range(12)]
    assert texts_of(pages, rows) == [f"Same words\nstory {i}" for i in range(12)]


def test_pages_with_articles_are_aligned_too(pages):
    page = "<body><article><p>Get our app</p></article><article><p>Same words</p><p>story {}</p></article></body>"
    rows = [(i, "http://news.example/a", page.format(i), "x") for i in range(12)]
    rows += [(100 + i, "http://copy.example/a", f"<div>offer {i}</div><article>same</article>", "x") for i in range(12)]
    assert texts_of(pages, rows) == [f"Same words\nstory {i}" for i in range(12)] + ["same"] * 12


def test_empty_pages_and_other_layouts_hide_no_template(pages):
    news = "<body><div>Daily News</div><div><p>story {}</p></div><div>All rights</div></body>"
    shop = "<body><section>Our shop</section><div><p>offer {}</p></div></body>"
    rows = [(i, "http://news.example/a", (news if i < 12 else shop).format(i), "x") for i in range(24)]
    rows += [(24, "http://news.example/b", None, "x"), (25, "http://news.example/c", "", "x")]
    assert texts_of(pages, rows) == [f"{'story' if i < 12 else 'offer'} {i}" for i in range(24)] + ["", ""]


def test_empty_pages(pages, spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.main_texts(none).count() == 0


def test_alignment_finds_the_largest_match():
    leaf = lambda said: ["", said, said]
    page = ["b", 0, [["p", 0, [leaf(1)]], ["x", 0, []], ["p", 0, [leaf(2)]]]]
    assert html_text.align(page, ["b", 0, [["p", 0, [leaf(7)]], ["p", 0, [leaf(8)]]]]) == (5, [(".0.0", 1, 1), (".1.0", 2, 2)])


marks = st.sampled_from(["\\", "###", "</turn>", "\n", "### assistant: ", "a", " ", "é", "\n</turn>\n"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=5), st.lists(marks, max_size=9).map("".join)), max_size=4))
def test_any_conversation_reads_back(turns):
    assert chat_format.parse("".join(chat_format.render(r, t) for r, t in turns)) == turns


def test_conversation_digests(spark):
    # Made-up turns, one of them full of the template's own marks.
    rows = [(1, 1, "assistant", "### </turn>"), (1, 0, "user", None), (1, 2, "assistant", "b"), (None, 0, None, "x")]
    rows += [(2, None, "user", "late"), (2, None, "user", "late")]
    data = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(data).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest("user\n\nassistant\n### </turn>\nassistant\nb\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (12, digest("### </turn>b"))
    assert got[2]["n_turns"] == 2 and got[None]["turns_sha256"] == digest("\nx\n")
    assert chat_format.conversation_digests(data.limit(0)).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 70)
    monkeypatch.setattr(topk, "TILE_QUERIES", 3)
    rng = random.Random(8)
    rows = [(i, [rng.randint(-2, 2) / 256 for _ in range(4)]) for i in range(400)]
    odd = [(1_000, None), (1_050, [None, 0.0, 0.0, 0.0]), (1_100, [float("nan")] * 4), (1_150, [float("inf")] * 4)]
    data = spark.createDataFrame([*rows, *odd, rows[50], rows[7]], "vec_id long, embedding array<float>")
    usable = data.where(topk.usable(F.col("embedding"))).select("vec_id", topk.grid(F.col("embedding"), 256).alias("vector"))
    got = topk.top_matches(usable.where("vec_id % 50 = 0"), usable, 5)
    vectors = np.array([[round(x * 256) for x in v] for _, v in rows])
    expected = set()
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected
    assert topk.top_matches(usable.limit(0), usable.limit(0), 5).count() == 0


def test_top_matches_over_shards_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAST_SHARD_ROWS", 20)
    monkeypatch.setattr(topk, "TILE_QUERIES", 7)
    rng = np.random.default_rng(5)
    rows = {i: rng.integers(-9, 9, 3 if i % 10 else 2).astype(float).tolist() for i in range(200)}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, vector array<double>")
    found = topk.top_matches(vectors.where("vec_id % 5 = 0"), vectors, 4)
    expected = []
    for q in range(0, 200, 5):
        scores = [(-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(map(tuple, found.collect())) == expected
