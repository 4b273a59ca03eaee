import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hiremill.llm import queries
from hiremill.llm.html_blocks import parse_blocks
from hiremill.llm.html_extraction import extract_main_text, extract_page_texts
from hiremill.llm.suffix_array import max_shared_stream_counts, suffix_array
from hiremill.sources.tables import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

# Synthetic page template with no semantic markup to identify the boilerplate.
PLAIN_PAGE_TEMPLATE = """<html><body><div><div>Daily Example</div><div>Home</div><div>World news</div></div>
<div>{}<p>Enjoyed this piece? Tell a friend about us.</p></div>
<div>All rights are kept by the Daily Example company and by its many authors, printed on day {}</div></body></html>"""


def create_pages_df(spark, rows):
    return create_literal_table(spark, rows, "page_id long, url string, html string")


def render_plain_page(lines, day):
    return PLAIN_PAGE_TEMPLATE.format("".join(f"<p>{line}</p>" for line in lines), day)


def texts_of(*pages):
    return [
        text
        for text, *_ in extract_page_texts(
            [tuple(parse_blocks(page)) for page in pages]
        )
    ]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_suffix_array_matches_brute_force(streams, length):
    tokens = [token for stream in streams for token in stream]
    order, _ = suffix_array(np.array(tokens, int), length)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + length]
    )
    stream_texts = ["".join(map(str, stream)) for stream in streams]
    expected = []
    for text in stream_texts:
        stream_counts = [
            sum(text[i : i + length] in other for other in stream_texts)
            for i in range(len(text) - length + 1)
        ]
        expected += [
            max(stream_counts[max(0, i - length + 1) : i + 1], default=1)
            for i in range(len(text))
        ]
    assert (
        max_shared_stream_counts(
            np.array(tokens, int), np.array(list(map(len, streams))), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("group_pages", [20, 256])
def test_removes_unmarked_boilerplate_with_and_without_host_splitting(
    spark, group_pages
):
    rng = random.Random(1)
    articles = [
        [generate_prose(rng, rng.randint(20, 60)) for _ in range(3)] for _ in range(120)
    ]
    articles[1] = articles[0]
    hosts = ["Hot.example"] * 110 + ["cold.example"] * 10
    rows = [
        (i, f"https://{host}/{i}", render_plain_page(articles[i], i))
        for i, host in enumerate(hosts)
    ]
    result = extract_main_text(create_pages_df(spark, rows), group_pages=group_pages)
    expected = [(i, "\n".join(lines), 0) for i, lines in enumerate(articles)]
    assert_same_rows(result.select("page_id", "text", "marked_chars"), expected)


@pytest.mark.parametrize("group_pages", [2, 25])
def test_split_host_matches_unsplit_extraction(spark, request, group_pages):
    if group_pages == 25:
        request.getfixturevalue("tiny_limits")
    rng = random.Random(5)
    articles = [[generate_prose(rng, 40), generate_prose(rng, 40)] for _ in range(60)]
    # Synthetic notices: each rare one is on two pages; the others are at and just below the template frequency threshold.
    rare_notices = [generate_prose(rng, 12) for _ in range(30)]
    at_threshold = generate_prose(rng, 12)
    below_threshold = generate_prose(rng, 12)
    bodies = [
        [*[at_threshold] * (i < 48), *lines, *[below_threshold] * (i < 47)]
        for i, lines in enumerate(articles)
    ]
    layout = (
        '<div><h1>Title {}</h1><div class="a"><p>{}</div><div class="b">{}</div></div>'
    )
    distinct_pages = [
        layout.format(i, "<p>".join(body), rare_notices[i // 2])
        for i, body in enumerate(bodies)
    ]
    expected = extract_page_texts([parse_blocks(page) for page in distinct_pages])
    assert expected[0][0] == "\n".join(["Title 0", *articles[0], below_threshold])

    page_indices = [*range(60), *[0] * 30]
    rows = [
        (page_id, f"https://hot.example/{page_id}", distinct_pages[i])
        for page_id, i in enumerate(page_indices)
    ]
    result = extract_main_text(
        create_pages_df(spark, rows), group_pages=group_pages
    ).drop("url")
    assert sorted(map(tuple, result.collect())) == [
        (page_id, *expected[i]) for page_id, i in enumerate(page_indices)
    ]
    assert (
        get_executed_plan(result)
        .partition("\n+- == Initial Plan")[0]
        .count("ArrowEvalPython [page_blocks")
        == 1
    )


def test_removes_only_template_text_from_plain_articles_on_split_host(spark):
    rng = random.Random(6)
    # Synthetic notices: one is on exactly 80% of the pages, the other on one page fewer.
    at_threshold = generate_prose(rng, 12)
    below_threshold = generate_prose(rng, 12)
    bodies = [
        [
            generate_prose(rng, 40),
            *[at_threshold] * (i < 48),
            generate_prose(rng, 40),
            *[below_threshold] * (i < 47),
        ]
        for i in range(60)
    ]
    rows = [
        (i, f"https://hot.example/{i}", "<article><p>" + "<p>".join(body))
        for i, body in enumerate(bodies)
    ]
    expected = [
        (i, "\n".join(line for line in body if line != at_threshold))
        for i, body in enumerate(bodies)
    ]
    assert_same_rows(
        extract_main_text(create_pages_df(spark, rows), group_pages=12).select(
            "page_id", "text"
        ),
        expected,
    )


def test_removes_boilerplate_from_single_page_using_markup():
    page = """<title>Tab</title><style>p{}</style><script>x = "</p>"</script><body class="has-sidebar">
    <form><div class="withSidebar"><header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookie-bar">We use cookies</div><!-- <p>hidden</p> --><![unknown[ section ]]>
    <article><header><h1>Fish &amp; chips</h1><p>By someone</p></header><p><b>One\n  t<i>w</i>o&nbsp;&#51;<br>four
    <p class="ad">Buy now<p>See <a href="/x">this</a><button>Like</button><ul><li>a<li>b</ul><aside>Related</aside>
    <p hidden>unseen</p><section class="comments"><article><p>First!</p></article></section></article>
    <div>Outside the article</div><footer>&copy; Example</footer></div></form>"""
    assert texts_of(page) == ["Fish & chips\nOne two 3\nfour\nSee this\na\nb"]


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="a"><h1>{title}</h1>{first}{second}</div>{comments}',
        '<main><div class="a"><h1>{title}</h1>{first}{second}<h3>Readers say</h3>{comments}</div></main>',
        '<div><h1>{title}</h1><div class="b">{first}</div>{offer}<div class="b">{second}</div></div>{comments}',
        '<div class="a"><h1>{title}</h1><div class="b">{first}</div><div class="c">{second}</div></div>{comments}',
        '<div class="with-sidebar"><div class="a"><h1>{title}</h1>{first}{second}</div></div>',
        "<article><h1>{title}</h1><section>{first}</section>{offer}<section>{second}</section></article>{comments}",
        "<article><h1>{title}</h1>{first}{second}<article>{teaser}</article></article><article>{teaser}</article>",
        '<table><tr><td class="a">{teaser}<td class="b"><h1>{title}</h1>{first}{second}</table>{comments}',
    ],
)
def test_excludes_unique_comments_and_teasers_outside_main_content(layout):
    rng, pages, expected = random.Random(4), [], []
    for _ in range(8):
        title, *lines = (generate_prose(rng, count) for count in (5, 40, 30, 30, 20))
        body = layout.format(
            title=title,
            first=f"<p>{lines[0]}<p>{lines[1]}",
            second=f"<p>{lines[2]}<ul><li>{lines[3]}</ul>",
            offer='<div class="x">Try the Daily Example free for one month</div>',
            comments='<div class="y">'
            + "".join(
                f'<div class="z"><p>{generate_prose(rng, 60)}</div>' for _ in range(4)
            ),
            teaser=generate_prose(rng, 25),
        )
        pages.append(
            f'<body><div class="m"><a href="/">{generate_prose(rng, 3)}</a></div>{body}</body>'
        )
        expected.append("\n".join([title, *lines]))
    assert texts_of(*pages) == expected


def test_preserves_article_repeated_on_every_page_of_host():
    text = generate_prose(random.Random(2), 80)
    assert (
        texts_of(*(f"<div>visit {i}</div><article>{text}</article>" for i in range(9)))
        == [text] * 9
    )


@pytest.mark.parametrize("group_pages", [1, 256])
def test_handles_edge_case_rows(spark, group_pages):
    long_text = generate_prose(random.Random(3), 60_000)
    duplicate_row = (4, "http://a.example", "<p>twice", "twice")
    rows = [
        (1, None, None, ""),
        (2, "no url", "", ""),
        (None, "http://b.example", "bare < text", "bare < text"),
        duplicate_row,
    ]
    rows += [
        duplicate_row,
        (5, "http://c.example", "<div><b>" * 3000 + long_text, long_text),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [row[:3] for row in rows])
    )
    result = extract_main_text(pages_df, group_pages=group_pages)
    assert "html" not in result.columns
    assert_same_rows(
        result.select("page_id", "url", "text"), [(*row[:2], row[3]) for row in rows]
    )
    assert_conflicting_columns_preserved(result)
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![-=\"' x",
                *"p td li h1 main script <p> </div> &#99999999999;".split(),
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    [text] = texts_of("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in records(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )
