"""Tests for wrapper induction and article extraction. All pages are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsift.llm import html_extraction, html_tokens, wrappers
from cardsift.llm.html_extraction import Template, extract_articles, infer_wrappers
from cardsift.llm.html_tokens import parse_page
from cardsift.llm.wrappers import REPEAT, Term
from tests.building import values
from tests.llm.building import sort_nulls_first, generate_text, with_conflicting_columns


def induce_wrapper(*pages):
    return reduce(Term.absorb, (Term.of_page(parse_page(page)) for page in pages))


def article(page, *other_pages):
    return Template(induce_wrapper(page, *other_pages).bounded()).article(
        parse_page(page)
    )


def make_unmarked_page(page_id):
    """Return ``(html, article_text)`` for a page where no tag or class identifies the article."""
    lines = [
        f"Title {page_id}",
        *generate_text(page_id, 40 + 12 * (page_id % 3)).split("\n"),
    ]
    paragraphs = "".join(f"<p>{line}</p>" for line in lines[1:])
    links = "".join(
        f"<li><a href='/{n}'>Story {n}</a>" for n in range(page_id, page_id + 4)
    )
    page = (
        f"<div class=a>Weather: {page_id} degrees</div><div class=b><h2>{lines[0]}</h2>{paragraphs}"
        f"<p>Like what you read? Tell a friend.</p><ul>{links}</ul></div><div class=c>Imprint</div>"
    )
    return page, "\n".join(lines)


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "h1[#text] p[#fixed]"),
        (
            ["<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e"],
            "h1[#text] h2[#fixed]? p[#text]",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "ul[(li[#text])+]"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(dt[#text] dd[#text])+"),
        (["<p>a<p>b", "<p>c<pre>d</pre><p>e<p>f"], "(p[#text]? pre[#fixed]?)+"),
        (["<p>a<p>end", "<p>b<p>c<p>end"], "(p[#text])+ p[#fixed]"),
    ],
)
def test_mismatches_generalize_to_slots_optionals_and_repeats(pages, expression):
    assert str(Term.unpack(induce_wrapper(*pages).pack())) == f"html[{expression}]"


def _render_element(element):
    tag, children = element
    return f"<{tag}>{''.join(children)}</{tag}>"


_blocks = st.recursive(
    st.sampled_from(["a<br>", "b<br>"]),
    lambda inner: st.tuples(
        st.sampled_from(["ul", "pre", "blockquote"]), st.lists(inner, max_size=4)
    ).map(_render_element),
    max_leaves=6,
)
_sites = st.lists(st.lists(_blocks, max_size=5).map("".join), min_size=1, max_size=4)


@settings(deadline=None, max_examples=400, database=None)
@given(_sites, _sites)
def test_merged_wrapper_matches_all_input_pages(left_pages, right_pages):
    def to_regex(term):
        inner = "".join(map(to_regex, term.children))
        pattern = f"(?:{inner})+" if term.label == REPEAT else f"{term.label}<{inner}>"
        return f"(?:{pattern})" + "?" * term.optional

    def serialize(node):
        return f"{node.label}<{''.join(map(serialize, node.children))}>"

    merged = induce_wrapper(*left_pages).absorb(induce_wrapper(*right_pages))
    for page in left_pages + right_pages:
        assert re.fullmatch(to_regex(merged), serialize(parse_page(page))), merged


def test_removes_boilerplate_and_normalizes_text():
    page = """<!DOCTYPE html><head><title>Tab</title><style>p{}</style>
        <script>document.write("</p><p>script")</script></head>
        <body class="has-sidebar"><form id="page"><header><h1>Site</h1></header>
        <div class="cookieNotice">We use cookies</div><nav><a href="/a>b">Home</a></nav>
        <main><article><header><h1>Fish &amp;\n chips</h1><p>Posted today</p></header>
        <p>One <b>bo</b>ld &lt;b&gt; &#233;<span class="ad"><span>Buy</span> now</span>
        1 < 2<!-- c -->
        <div class="ad-slot">Advert</div><p>  Two<br>Three</p><ul><li>Four<li>Four</ul>
        <form><button>Send</button></form><section id="comments"><article>Reader</article></section>
        </article><aside>Elsewhere</aside></main><footer>Imprint</footer></form>"""
    assert article(page) == "Fish & chips\nOne bold <b> é 1 < 2\nTwo\nThree\nFour\nFour"


def test_preserves_article_across_duplicate_pages():
    page = "<div class=a>{}</div><article><h1>Title</h1><p>The very same long text.</p></article>"
    assert article(*map(page.format, range(9))) == "Title\nThe very same long text."


@pytest.mark.parametrize("opening", ["<blockquote>", "<p class='{}'>", "<p>"])
def test_preserves_text_in_deep_irregular_and_long_pages(opening):
    def make_page(seed):
        lines = generate_text(seed, 3_000 + seed).split()
        return "".join(opening.format(line) + line for line in lines), "\n".join(lines)

    (first_page, expected), (second_page, _) = make_page(1), make_page(2)
    assert article(first_page) == article(first_page, second_page) == expected
    assert len(induce_wrapper(first_page, second_page).bounded().pack()) < 30_000


def test_infers_one_template_per_host(spark):
    site_rows = [
        (n, f"https://User@Site.example:8/{n}", *make_unmarked_page(n))
        for n in range(40)
    ]
    boilerplate = "Like what you read? Tell a friend."
    edge_case_rows = [
        site_rows[0],
        (40, "https://site.example/", None, ""),
        (41, "https://site.example/", "", ""),
        (42, "https://other.example/", f"<p>{boilerplate}", boilerplate),
        (None, None, "<nav>Menu</nav>Just text <", "Just text <"),
        (43, "not a url", "<footer>Only furniture", ""),
    ]
    schema = "page_id long, url string, html string, text string"
    pages = with_conflicting_columns(
        spark.createDataFrame(site_rows + edge_case_rows, schema)
    )
    expected = sort_nulls_first(
        (page_id, url, text) for page_id, url, _, text in site_rows + edge_case_rows
    )
    assert values(extract_articles(pages), "page_id", "url", "text") == expected

    wrappers_df = infer_wrappers(pages)
    counts = {row.host: Term.unpack(row.wrapper).count for row in wrappers_df.collect()}
    assert counts == {"site.example": 41, "other.example": 1}
    new_pages = spark.createDataFrame(
        [(1, "http://site.example/new", *make_unmarked_page(77))], schema
    )
    assert (
        extract_articles(new_pages, wrappers_df).first().text
        == make_unmarked_page(77)[1]
    )


def make_unique_class_blocks(block_ids):
    """Return the HTML and text lines for paragraphs that each have a unique class."""
    names = [
        "".join(chr(ord("q") + int(digit)) for digit in str(block_id))
        for block_id in block_ids
    ]
    blocks = "".join(f"<p class={name}>Block {name}</p>" for name in names)
    return blocks, [f"Block {name}" for name in names]


def count_extraction_mismatches(spark, sites):
    """Count the pages per host whose extracted text differs from the expected text.

    ``sites`` maps each host to its ``(html, expected_text)`` pairs.
    """
    cases = [(host, *pair) for host, site in sites.items() for pair in site]
    rows = [(i, f"https://{host}/{i}", page) for i, (host, page, _) in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    actual = dict(values(extract_articles(pages), "page_id", "text"))
    return dict(
        Counter(host for i, (host, _, text) in enumerate(cases) if actual[i] != text)
    )


def test_template_is_robust_to_long_irregular_and_wide_pages(spark):
    def make_extended_page(page_id, blocks, lines):
        page, text = make_unmarked_page(page_id)
        return page.replace("<p>Like", blocks + "<p>Like"), "\n".join([text, *lines])

    def make_wide_page(page_id):
        page, text = make_extended_page(page_id, f"<p>{page_id} {'word ' * 2_000}", [])
        return (
            page + make_unique_class_blocks(range(900))[0],
            f"{text}\n{page_id}{' word' * 2_000}",
        )

    site = [make_unmarked_page(page_id) for page_id in range(40)]
    lines = [f"Paragraph {n}" for n in range(1_600)]
    long_page = make_extended_page(
        40, "".join(f"<p>{line}</p>" for line in lines), lines
    )
    blocks, block_lines = make_unique_class_blocks(range(70))
    outlier_page = (f"<div class=b>{blocks}</div>", "\n".join(block_lines))
    sites = {
        "odd.example": [long_page, make_extended_page(41, blocks, block_lines), *site],
        "unlike.example": [outlier_page, *site],
        "varied.example": [
            make_extended_page(n, *make_unique_class_blocks(range(n, 2_000, 40)))
            for n in range(40)
        ],
        "paired.example": [
            make_extended_page(n, *make_unique_class_blocks(range(n // 2, 2_000, 20)))
            for n in range(40)
        ],
        "wide.example": [make_wide_page(page_id) for page_id in range(6)],
    }
    assert count_extraction_mismatches(spark, sites) == {}


def test_text_repeated_within_few_pages_is_not_boilerplate():
    def make_page(page_id):
        lines = [
            " ".join(generate_text(page_id, 60).split()),
            *["Chorus"] * (5 + page_id),
        ]
        return f"<p>{lines[0]}</p>" + "<pre>Chorus</pre>" * (5 + page_id), "\n".join(
            lines
        )

    first_page, expected = make_page(0)
    assert (
        article(first_page, "<h2>Song</h2>" + make_page(1)[0] + "<h3>End</h3>")
        == expected
    )


@pytest.mark.parametrize("depth", [50, 5_000])
def test_deep_nesting_preserves_article_and_excludes_boilerplate(depth):
    def nest(content):
        return "<div>" * depth + content + "</div>" * depth

    boilerplate = (
        f"<nav>{nest('Menu')}</nav><div class=ad>Buy</div><ul><li><a>Source</a></ul>"
    )
    article_html = f"<article><h1>Title</h1>{nest(f'<p>Deep</p>{boilerplate}')}<p>Last</p></article>"
    for page in (f"<div>{article_html}</div>", nest(f"{article_html}<p>Elsewhere</p>")):
        assert article(page) == article(page, page) == "Title\nDeep\nSource\nLast"


@pytest.mark.parametrize(
    "rest",
    [
        "<section><h2>Part {0}</h2><p>The end {0}</p></section>",
        "<p>The end {0}</p>",
        "<div>It ended on day {0}.</div>",
        "<table><tr><td>Row {0}<td>{0}</table>",
    ],
)
def test_extracts_full_article_across_uneven_sections(rest):
    def make_page(page_id):
        paragraphs = "".join(
            f"<p>{line}</p>" for line in generate_text(page_id, 60).split("\n")
        )
        article_html = f"<section><h1>Title {page_id}</h1>{paragraphs}</section>{rest.format(page_id)}"
        text = "\n".join(re.findall(">([^<]+)<", article_html))
        return (
            f"<main>{article_html}<p>Tell a friend.</p><aside>See {page_id}.</aside></main>",
            text,
        )

    pages, texts = zip(*map(make_page, range(5)), strict=True)
    assert article(*pages) == texts[0]


# Each layout pairs an HTML template with its expected article lines, separated by "|".
# Placeholders stand for text that varies from page to page.
PAGE_LAYOUTS = {
    "layout": (
        "<div class='content has-sidebar'><h2>{t}</h2><p>{a}<p>{b}</div>",
        "{t}|{a}|{b}",
    ),
    "form": (
        "<form><h2>{t}</h2><p>{a}<p>{b}<div class=ad>{c}</div></form>",
        "{t}|{a}|{b}",
    ),
    "tag": (
        "<div class='post tag-social'><h2>{t}</h2><p>{a}<p>{b}</div><div class=my-ad><p>{c}</div>",
        "{t}|{a}|{b}",
    ),
    "section": (
        "<article><h1>{t}</h1><p>{a}<section id=related-work><p>{b}</section>"
        "<div class=related-posts><p>{c}</div></article>",
        "{t}|{a}|{b}",
    ),
    "inline": (
        "<article><p>{a}<p>Price <span class=share-price>{n}</span> today</article>",
        "{a}|Price {n} today",
    ),
    "headings": (
        "<article><h1>{t}</h1><h2>Ingredients</h2><ul><li>{a}</ul><h2>Method</h2><p>{b}"
        "<table><tr><th>Serves<th>Minutes<tr><td>{n}<td>1{n}</table><h2>Follow</h2><p>Us</article>",
        "{t}|Ingredients|{a}|Method|{b}|Serves|Minutes|{n}|1{n}",
    ),
    "header": (
        "<article><header><h2>{t}</h2><p>{a}<p>Day {n}</header><p>{b}</article>",
        "{t}|{a}|{b}",
    ),
    "sources": (
        "<article><p>{a}<ul><li><a href=x>{b}</a></ul></article><ul><li><a href=y>{c}</a></ul>",
        "{a}|{b}",
    ),
    "bare": ("<div class=x>{t}</div><div class=y><p>{a}<p>{b}</div>", "{t}|{a}|{b}"),
    "comments": (
        "<div class=x><h2>{t}</h2><p>{a}</div><div class=y>{records}</div>",
        "{t}|{a}",
    ),
}


def test_extracts_exact_article_across_class_names_and_layouts(spark):
    def make_page(page_id, markup, text_template):
        slots = {
            key: generate_text(10 * page_id + i, 11) for i, key in enumerate("abc")
        } | {"n": page_id}
        comment_html = "<div class=r><div>Reader {n}</div><p>{c}</div>".format(**slots)
        slots |= {"t": f"The title {page_id}", "records": comment_html * (page_id % 4)}
        html = f"<nav><a>Home</a></nav>{markup}<footer>Imprint</footer>".format(**slots)
        return html, text_template.format(**slots).replace("|", "\n")

    sites = {
        name: [make_page(n, *layout) for n in range(10)]
        for name, layout in PAGE_LAYOUTS.items()
    }
    assert count_extraction_mismatches(spark, sites) == {}


def test_outlier_page_does_not_affect_other_pages(spark):
    boilerplate = "<p>Like what you read? Tell a friend.</p>"
    (page, text), site = make_unmarked_page(50), [
        make_unmarked_page(page_id) for page_id in range(50)
    ]
    sites = {
        "reworded.example": [
            (page.replace(boilerplate, "<p>Bye.</p>"), f"{text}\nBye."),
            *site,
        ],
        "lacking.example": [(page.replace(boilerplate, ""), text), *site],
        "copied.example": site[:20] + site[:1] * 30,
    }
    assert count_extraction_mismatches(spark, sites) == {}


def test_sample_extraction_is_unchanged_without_semantic_tags_and_classes(
    spark, sample_folder
):
    pages = spark.read.parquet(f"{sample_folder}/pages.parquet")
    generic_class_html = F.regexp_replace("html", 'class="[^"]*"', 'class="x"')
    generic_html = F.regexp_replace(
        generic_class_html, "<(/?)(article|nav|footer|header|aside|main)\\b", "<$1div"
    )
    expected = values(extract_articles(pages), "page_id", "text")
    assert (
        values(
            extract_articles(pages.withColumn("html", generic_html)), "page_id", "text"
        )
        == expected
    )


def test_wrapper_size_limits_do_not_affect_extracted_text(spark, monkeypatch):
    pages, texts = zip(*map(make_unmarked_page, range(12)), strict=True)
    nested_pages = ["<div>" * 6 + page for page in pages]
    monkeypatch.setattr(wrappers, "_MAX_TERMS", 1)
    assert article(*pages) == article(*nested_pages) == texts[0]
    monkeypatch.setattr(html_tokens, "_OUTER_LEVELS", 2)
    monkeypatch.setattr(html_tokens, "_INNER_LEVELS", 3)
    assert article(*nested_pages) == texts[0]
    monkeypatch.setattr(html_extraction, "_RARE_PLACES", 1)
    assert (
        count_extraction_mismatches(spark, {"site.example": list(zip(pages, texts))})
        == {}
    )
