"""Test main text extraction on sample pages and synthetic sites with and without semantic markup."""

import html
import random
import re
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    edge_case_rows,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from touchline.llm import differencing
from touchline.llm.content import select_main_lines
from touchline.llm.differencing import (
    common_subsequence,
    compare_outlines,
    build_outline,
)
from touchline.llm.extraction import extract_main_text
from touchline.llm.markup import parse_page_lines
from touchline.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
DIV_ONLY_TEMPLATE = (
    "<div>Welcome to {0}</div><div><div>Latest from {0}</div><div>{1}</div>"
    "<div>Tell your friends about {0}</div></div><p>We store small files on your device</p>"
)


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    return to_multiset(extract_main_text(pages_df).select("page_id", "text").collect())


def extract_page_text(page, neighbours):
    lines = parse_page_lines(page)
    comparison = compare_outlines(
        build_outline(lines),
        [build_outline(parse_page_lines(other)) for other in neighbours],
    )
    return "\n".join(lines[i].text for i in select_main_lines(lines, comparison))


def article_text(page):
    article = re.search("(?s)<article>(.*)</article>", page)[1]
    blocks = (
        " ".join(split_words(html.unescape(part)))
        for part in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def generate_sentence(rng, n_words=20):
    return " ".join(generate_text(rng, n_words).split())


@pytest.fixture(scope="module")
def sample_pages(sample_dir):
    table = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url", "html"]
    )
    return list(zip(*table.to_pydict().values()))


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a <b> b</b>\n\tc<br>d<p>e &amp;lt; &#x1F600;&eacute;",
            ["a b c", "d", "e &lt; 😀é"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</script>1 < 2<!-- <p>no -->!<style>p{",
            ["1 < 2!"],
        ),
        ("<p title='a>b'>x</p></div></span><p class=\"cut", ["x"]),
        (
            "<nav><ul><li>a<li>b</ul></nav><p>c<span class=ad>d</span>e<form>f</form>",
            ["ce"],
        ),
        (
            "<header>a</header><article><header>b</header><div id=comments>c</div>",
            ["b"],
        ),
        ("<div class='has-sidebar'><p class=notice>a<p>b<p hidden>c", ["b"]),
        (
            "<form>a<main><h2 id='related-work'>b</h2><div id=related>c</div></main>d",
            ["b"],
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_visible_content_blocks(page, lines):
    assert [
        line.text for line in parse_page_lines(page) if not line.is_furniture
    ] == lines


def test_extracts_full_articles_from_sample_pages(spark, sample_dir, sample_pages):
    texts = [(page_id, url, article_text(page)) for page_id, url, page in sample_pages]
    expected = [(*row, len(row[2])) for row in texts]
    assert to_multiset(
        row[:4] for row in page_texts(spark, sample_dir).collect()
    ) == to_multiset(expected)


def test_extracts_same_text_without_semantic_markup(spark, sample_pages):
    pages_per_host = Counter(url.split("/")[2] for _, url, _ in sample_pages)
    pages_with_neighbours = [
        row for row in sample_pages if pages_per_host[row[1].split("/")[2]] > 1
    ]
    tag_pattern = re.compile(r"<(/?)(?:nav|div|article|footer|h1|ul|li)\b[^>]*>")
    generic_pages = [
        (page_id, url, tag_pattern.sub(r"<\1div>", page))
        for page_id, url, page in pages_with_neighbours
    ]
    assert run_extraction(spark, generic_pages) == to_multiset(
        (i, article_text(page)) for i, _, page in pages_with_neighbours
    )


def test_boilerplate_remains_when_alignment_is_disabled(sample_pages, monkeypatch):
    page, *neighbours = (row[2] for row in sample_pages[:3])
    assert extract_page_text(page, neighbours) == article_text(page)
    monkeypatch.setattr(differencing, "common_subsequence", lambda left, right: [])
    assert extract_page_text(page, neighbours).split("\n") == [
        line.text for line in parse_page_lines(page)
    ]


@pytest.mark.parametrize("n_neighbours", [0, 1, 3])
@pytest.mark.parametrize(
    "body",
    [
        "<div class='content-sidebar-wrap'><article><p>{0}<p>{1}</article><aside>{2}</aside></div>",
        "<div class='content-sidebar-wrap'><div><p>{0}<p>{1}</div><aside>{2}</aside></div>",
        "<form><article><p>{0}<p>{1}</article><div>{2}</div></form>",
        "<article class='post comments-open'><p>{0}<p>{1}</article>",
        "<article><p>{0}<div class='side-by-side'><p>{1}</div></article>",
        "<article><p>{0}</article><div class=ad>{2}</div><article><p>{1}</article>",
        "<article><p>{0}<div class=ad-slot><p>{2}</div><p>{1}<form><p>{2}</form></article>",
        "<div><p>{0}<p>{1}</div><div id=comments>"
        + "<div class=comment><p>{2}</div>" * 50,
        "<div><p>{0}</p><div><p>{1}</div></div>",
    ],
    ids=range(9),
)
def test_tag_and_class_heuristics_preserve_article_text(body, n_neighbours):
    rng = random.Random(1)
    texts = [
        (generate_sentence(rng, 200), generate_sentence(rng), generate_sentence(rng, 8))
        for _ in range(n_neighbours + 1)
    ]
    template = "<nav><a href=/>{2}</a></nav>" + body + "<footer>{2}</footer>"
    page, *neighbours = (template.format(*sentences) for sentences in texts)
    assert extract_page_text(page, neighbours) == "\n".join(texts[0][:2])


@pytest.mark.parametrize("seed", range(20))
def test_removes_lines_shared_by_all_neighbours(seed):
    rng = random.Random(seed)

    def generate_blocks(tags, n_words):
        sampled_tags = rng.choices(tags, k=rng.randint(1, 4))
        return "".join(
            f"<{tag}>{generate_sentence(rng, n_words)}</{tag}>" for tag in sampled_tags
        )

    template = "{}<article>{}{{}}{}</article>{}".format(
        *(generate_blocks(["p", "div"], 5) for _ in range(4))
    )
    page, *neighbours = (
        template.format(generate_blocks(["p", "h2"], 60))
        for _ in range(rng.randint(3, 5))
    )
    page_lines, *neighbour_lines = (
        [line.text for line in parse_page_lines(markup)]
        for markup in (page, *neighbours)
    )
    expected = [
        line
        for line in page_lines
        if not all(line in lines for lines in neighbour_lines)
    ]
    assert extract_page_text(page, neighbours).split("\n") == expected


def test_removes_template_boilerplate_without_semantic_markup(spark, as_if_large):
    rng, rows, expected = random.Random(1), [], []
    for site, n_pages in {
        "a.example/news": 40,
        "a.example/shop": 3,
        "b.example": 2,
    }.items():
        for page_number in range(n_pages):
            first, last = (" ".join(generate_text(rng, 20).split()) for _ in range(2))
            article = [first, "A saying that every article quotes.", last]
            page = DIV_ONLY_TEMPLATE.format(
                site, "".join(f"<p>{line}</p>" for line in article)
            )
            for url in (
                f"http://{site}/{page_number}",
                f"https://{site}/{page_number}?ref=feed#top",
            ):
                expected.append((len(rows), "\n".join(article)))
                rows.append((len(rows), url, page))
    rows.append(
        (-1, "http://alone.example/", "<nav>Home</nav><div>Latest from b.example</div>")
    )
    rows.append(
        (
            -2,
            None,
            "<h1>Title</h1><p>Buy now</p><div id=post><p>The whole story</p></div>",
        )
    )
    expected += (-1, "Latest from b.example"), (-2, "Title\nThe whole story")
    assert run_extraction(spark, rows) == to_multiset(expected)


@pytest.mark.parametrize("texts", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_handles_edge_cases_and_empty_input(spark, texts):
    rows = [
        (i, url, text)
        for i, text in texts
        for url in (None, "", "junk", "http://example.com")
    ]
    assert run_extraction(spark, rows) == to_multiset(
        (i, " ".join(split_words(text))) for i, _, text in rows
    )
