"""Tests for HTML text extraction. The inline pages are synthetic and not in the decision tree's training set."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import generate_prose
from tests.support import make_df, collect_sorted_tuples, values
from tidydesk.llm import queries
from tidydesk.llm.html_extraction import (
    extract_main_text,
    load_seed_pages,
    train_block_tree,
)

LINES = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 25),
    "Two words",
    generate_prose(3, 8),
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
MENU = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{generate_prose(item, 1 + item)}</a>' for item in range(5)
    )
    + "</ul>"
)
FILLER = f"<p>{generate_prose(9, 45)}</p>"

LAYOUTS = [
    f"<div>{FILLER}</div><div><section><h1>Title</h1>{BODY.replace('<p>S', '</section><section><p>S')}</section></div>",
    f"<h1>Title</h1><div><main>{BODY}</main><div>{FILLER}</div></div>",
    f"<header><h1>Site</h1>{MENU}</header><article><h1>Title</h1>{BODY}</article>"
    f"<aside>{FILLER}</aside><footer>{FILLER}</footer>",
    f'<div class="menu">{MENU}</div><div class="post">'
    f'<h1>Title</h1>{BODY}<div class="ad-slot">{FILLER}</div></div><div id="userComments">{FILLER * 9}</div>',
    f"<div>{MENU}</div><div>{FILLER}</div><div><div><h1>Title</h1><div>{BODY}</div></div>"
    f"<div>{FILLER * 2}</div></div><div>Imprint</div>",
    f'<body class="nav-open"><form><div class="with-sidebar"><main>'
    f"<h1>Title</h1>{BODY}{MENU}</main><div>{FILLER}</div></div></form>",
    f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY.replace('</p>', '')}<tr><td>{FILLER}</table>",
    f"<nav>{MENU}</nav><article><header><h1>Title</h1>"
    f"</header>{BODY.replace('p>', 'div>')}<article>{FILLER}</article><form>{FILLER}</form>",
    f"<div role=banner>{FILLER}</div><h1>Title</h1><article>{BODY}<p hidden>x<noscript><p>y</p>"
    f"</noscript></p></article><div>{FILLER}</div>",
    f"<nav>{MENU}</nav><h1>Title</h1>{BODY}<footer>{FILLER}</footer>",
    f"<div id=header><h1><a href=/>Site</a></h1></div><div>{MENU}</div><div>"
    f"<h2>Title</h2>{'<br>'.join(LINES)}</div><div>{generate_prose(9, 12)}</div>",
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_seed_pages(spark))


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    texts = values(
        extract_main_text(make_df(spark, "html string", LAYOUTS), tree), "text"
    )
    assert [
        i for i, text in enumerate(texts) if text != "\n".join(["Title", *LINES])
    ] == []


def test_handles_html_entities_whitespace_and_edge_cases(spark, tree):
    cases = [
        (None, ""),
        ("", ""),
        (
            f"<script>let a = '<p>{generate_prose(1, 50)}</p>'</script><style>p {{}}</style><!-- <p>gone</p> -->",
            "",
        ),
        (
            "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&nbsp;<b>bo</b>ld <a href='>'>link</a> <button>Go</button>",
            "a&b <i> é bold link",
        ),
        ("<article></div></p><![x]><p>stray tags</span>", "stray tags"),
        ("<article>" + "<div>" * 20_000 + "deep", "deep"),
        (
            "<article>" + "<p>one of many lines" * 30_000,
            "\n".join(["one of many lines"] * 30_000),
        ),
    ]
    pages_df = make_df(
        spark, "html string, blocks string", cases + cases[3:4]
    ).withColumn("text", F.lit(1))
    assert (
        values(extract_main_text(pages_df, tree), F.col("text") == F.col("blocks"))
        == [True] * 8
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_block_tree_learns_from_training_labels(spark):
    labelled_df = make_df(
        spark,
        "html string, main_text string",
        [("<p>a b c d e f</p><p>g</p><p>h i j k l</p>", "g"), ("<p>x</p>", None)],
    )
    pages_df = make_df(
        spark, "html string", ["<p>one</p><p>two three four five six seven</p>"]
    )
    assert values(
        extract_main_text(pages_df, train_block_tree(labelled_df)), "text"
    ) == ["one"]
    assert train_block_tree(labelled_df.limit(0)) is True


def test_extracts_exact_article_text_from_sample_pages(spark, samples):
    expected = []
    for page in (
        pq.read_table(samples / "sf0.1" / "pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        collect_sorted_tuples(queries.page_texts(spark, str(samples / "sf0.1")))
        == expected
    )
