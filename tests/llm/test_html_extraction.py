import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from kerbflow.llm.corpus import read_table
from kerbflow.llm.dom import parse
from kerbflow.llm.html_extraction import (
    CONTENT,
    extract_main_text,
    extract_main_text_batch,
    pop_labels,
    train_content_model,
)
from kerbflow.llm.queries import page_main_texts
from kerbflow.llm.starter_pages import compose_page, starter_pages
from kerbflow.llm.tree_crf import Forest, TreeCrf
from tests.llm.texts import make_documents_df, prose, normalize_rows

# The pages below, including their reader comments, are synthetic.
A, B, C, X, Y, Z = (prose(seed, 40) for seed in "abcxyz")
MENU = "".join(f'<a href="/{i}">Item {i}</a> ' for i in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><h1>Title</h1><p>{A}</p>
        <aside><p>{X}</p></aside><h2>Part</h2><p>{B}</p><div class="ad-slot">Buy our things today</div><p>Yes.</p>
        <p>{C}</p></article><section id="comments"><h2>Said</h2><article><p>{Y}</p></article>
        <article><p>{Z}</p></article></section></main><footer><p>{X}</p></footer>""",
    "named": f"""<div class="cookieBanner"><p>{X}</p><button>OK</button></div><div id="top-menu">{MENU}</div>
        <div id="page"><div class="entry-content"><h1>Title</h1><p>{A}<h2>Part</h2><p>{B}<p>Yes.<p>{C}
        <form><p>Get our letter</p><input name=a></form></div><div class="comment-list"><div class="comment-body">
        <p>{X} {Y}</p><p>{Z} {X}</p></div></div><div class="sidebar"><p>{Y}</p></div></div>
        <div id="footer">{Z}</div>""",
    "anonymous": f"""<div class="q1">{MENU}</div><div class="q2"><div class="q3"><h1>Title</h1><p>{A}</p><h2>Part</h2>
        <p>{B}</p><p>Yes.</p><p>{C}</p></div><div class="q4"><div class="q5"><b>bo</b><p>{X}</p></div>
        <div class="q5"><b>al</b><p>{Y}</p></div></div></div><div class="q6">&copy; Site. {MENU}</div>""",
    "table": f"""<TABLE><TR><TD COLSPAN=2>{MENU}<TR><TD>{MENU}<TD><H1>Title</H1>{A}<H2>Part</H2>
        {B}<BR><BR>Yes.<BR> <BR>{C}<TR><TD>All rights reserved</TABLE>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(starter_pages(spark))


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 0, 1, 1, 3]
    crf = TreeCrf(
        {node: node + 1 for node in range(6)},
        rng.normal(size=(7, 3)),
        rng.normal(size=(3, 3)),
    )
    nodes, pairs = np.zeros((6, 3)), np.zeros((3, 3))
    for states in map(np.array, itertools.product(range(3), repeat=6)):
        edges = states[parents[1:]], states[1:]
        weight = np.exp(
            crf.node_weights[np.arange(1, 7), states].sum()
            + crf.edge_weights[edges].sum()
        )
        nodes[np.arange(6), states] += weight
        np.add.at(pairs, edges, weight)
    beliefs, expected_pairs = crf.infer(
        Forest([(parents, [[node] for node in range(6)])] * 2, crf.vocabulary)
    )
    assert beliefs == pytest.approx(np.vstack([nodes, nodes]) / nodes[0].sum())
    assert expected_pairs == pytest.approx(2 * pairs / nodes[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>no</p> --><p>yes',
            ["yes"],
        ),
        ("<p>a &amp;amp; &#x42;&lt;p&gt;", ["a &amp; B<p>"]),
        (
            "<p> one\n\t<b>tw</b>o<br>three <p>1 < 2<ul><li>a<li>b</ul>",
            ["one two three", "1 < 2", "a", "b"],
        ),
        (
            '<p title="a > b">x<span hidden>no<span>no</span>no</span><svg><title/><text>no</text></svg>y',
            ["xy"],
        ),
        (
            '<div style="display: none"><div>no</div>no</div><p hidden>no<p>yes<script>never closed',
            ["yes"],
        ),
        ("<div><button>never closed</div>yes &#" + "9" * 5_000 + ";", ["yes \ufffd"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_handwritten_layouts(model, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], model)[0].split("\n\n") == [
        "Title",
        A,
        "Part",
        B,
        "Yes.",
        C,
    ]


def test_exact_match_rate_on_held_out_pages(model):
    pages = [compose_page(f"held out {i}") for i in range(400)]
    expected = [
        "\n\n".join(
            node.text
            for node, state in zip(nodes, pop_labels(nodes))
            if node.text and state == CONTENT
        )
        for nodes in map(parse, pages)
    ]
    actual = extract_main_text_batch(
        [re.sub(r' data-label="\w+"', "", page) for page in pages], model
    )
    assert (
        np.mean(
            [
                actual_text == expected_text
                for actual_text, expected_text in zip(actual, expected)
            ]
        )
        > 0.9
    )


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + f"<p>{A}</p>" * 5_000
    deep_page = "<div>" * 5_000 + f"<article><h1>Title</h1><p>{A}"
    malformed_page = "<" * 50_000 + "<a " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, malformed_page),
        (4, long_page),
        (None, deep_page),
        (None, deep_page),
    ]
    pages = make_documents_df(spark, rows, ("page_id", "html")).withColumns(
        {"url": lit(None), "text": lit(1)}
    )
    result = extract_main_text(pages, model).filter(
        "page_id IS DISTINCT FROM 3 OR n_chars > 50000"
    )
    texts = [
        (1, ""),
        (2, ""),
        (4, "\n\n".join([A] * 5_000)),
        (None, f"Title\n\n{A}"),
        (None, f"Title\n\n{A}"),
    ]
    assert normalize_rows(result) == normalize_rows(
        (page_id, None, text, len(text)) for page_id, text in texts
    )
    assert extract_main_text(pages.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="no labelled pages"):
        train_content_model(pages.limit(0))


def test_job_extracts_article_element_from_stored_pages(spark, large_tables):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<\w+>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row.page_id: extract_article(row.html)
        for row in read_table(spark, large_tables, "pages").collect()
    }
    actual = {
        row.page_id: row.text for row in page_main_texts(spark, large_tables).collect()
    }
    assert [
        page_id for page_id in expected if actual[page_id] != expected[page_id]
    ] == []
