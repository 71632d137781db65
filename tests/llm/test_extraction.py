"""Tests for HTML parsing, exact inference, and extraction accuracy on unseen pages. The markup here is synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from slotmill.llm import plans
from slotmill.llm.extraction.dom import parse
from slotmill.llm.extraction.forest import Forest
from slotmill.llm.extraction.layouts import generate_synthetic_pages
from slotmill.llm.extraction.pages import extract_main_text, train_extractor
from slotmill.llm.extraction.tree_model import FRAME, sum_product
from slotmill.operators.evaluation import create_local_dataframe
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import prose, with_conflicting_columns

ONE, TWO, OTHER = (" ".join(prose(seed, 45).split()) for seed in range(3))
LINKS = '<a href="/">Home</a> <a href="/a">News</a> <a href="/b">Contact</a>'
STORY = f"<h1>A title</h1><p>{ONE}</p><p>{TWO}</p>"
STORY_TEXT = f"A title\n{ONE}\n{TWO}"
PAGES = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main><aside><p>{OTHER}</p></aside>
        <form><p>Write to us</p><input><button>Send</button></form><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-bar">{OTHER}</div><div id="topMenu">{LINKS}</div><div class="page has-sidebar">
        <div class="post-content">{STORY}</div><div class="sidebar"><p>{OTHER}</p></div></div>
        <div id="foot">Ltd</div>""",
    "unnamed": f'<div class="x1">{LINKS}</div><div class="x2">{STORY}</div><div class="x3">&copy; Example</div>',
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td><ul><li><a href=x>More</a></ul></table><p>&copy; Example",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{ONE}<div class="ad">{OTHER}</div>
        <aside>{OTHER}</aside><p>{TWO}<p hidden>x</p><div class="share">{LINKS}</div>
        <footer>Filed</footer></article>""",
    "long thread": f'<div>{STORY}</div><div class="comments">{f"<div><p>{OTHER}</p></div>" * 3000}</div>',
    "deep": f"<nav>{LINKS}</nav>{'<div>' * 3000}{STORY}",
    "bare": STORY,
    "unwrapped": f"<nav>{LINKS}</nav>{STORY}<aside>{OTHER}</aside><footer>{OTHER}</footer>",
    "main alone": f"<div>{LINKS}</div><main>{STORY}</main><div>{OTHER}</div>",
    "split": f"""<div id="menu">{LINKS}</div><div><div class="text"><h1>A title</h1><p>{ONE}</p></div>
        <div class="promo">{OTHER}</div><div class="text"><p>{TWO}</p></div></div>""",
    "names run together": f"""<div id="topnav">{LINKS}</div><div id="maincontent">{STORY}
        <div class="adbox"><p>{OTHER}</p></div><div id="usercomments"><p>{OTHER}</p></div></div>""",
    "names of states": f"""<div class="wrapper nav-closed"><nav>{LINKS}</nav>
        <article class="post comments-open">{STORY}</article><aside><p>{OTHER}</p></aside></div>""",
    "custom elements": f"""<app-header>{LINKS}</app-header><app-article><h1>A title</h1><p>{ONE}</p>
        <amp-ad><div>Loading</div></amp-ad><p>{TWO}</p></app-article><app-footer>&copy; Example</app-footer>""",
    "site name on top": f"""<header><h1>Site</h1><p>A motto</p></header>
        <div class="post">{STORY.replace("h1>", "h2>")}</div><div class="sidebar"><p>{OTHER}</p></div>""",
}
PAGES |= {
    f"unclosed {tag} in the {location}": f"<nav>{LINKS}{f'<{tag}>' * (location == 'menu')}</nav><article><h1>A title</h1>"
    f"<p>{ONE}</p>{f'<{tag} src=x>' * (location == 'article')}<p>{TWO}</p></article><footer><{tag}></{tag}>Ltd</footer>"
    for tag in ("svg", "video", "object", "iframe", "select")
    for location in ("menu", "article")
}
PAGES |= {
    f"{attribute} around {part}": f"<nav>{LINKS}</nav><article>{before}<div {attribute}>{inside}</div></article>"
    for attribute in ('class="legal-content"', 'class="paywall"')
    for part, before, inside in (
        ("all", "", STORY),
        ("the body", "<h1>A title</h1>", f"<p>{ONE}</p><p>{TWO}</p>"),
        ("the rest", f"<h1>A title</h1><p>{ONE}</p>", f"<p>{TWO}</p>"),
    )
}
PAGES |= {
    boilerplate[
        :30
    ]: f"<nav>{LINKS}</nav><article><h1>A title</h1><p>{ONE}</p>{boilerplate}<p>{TWO}</p></article>"
    for boilerplate in (
        f'<ins class="adsbygoogle"><div>{OTHER}</div></ins>',
        f'<comment-list class="comments"><p>{OTHER}</p><p>{OTHER}</p></comment-list>',
        f"<span hidden><p>{OTHER}</p></span>",
        f'<div aria-label="Advertisement"><p>{OTHER}</p></div>',
        f'<div aria-hidden="true">{OTHER}</div>',
        '<div class="paywall"><p>Members read on.</p><button>Become one</button></div>',
    )
}
PAGES |= {
    boilerplate[
        :30
    ]: f"<article><h1>A title</h1><p>{ONE[:20]}{boilerplate}{ONE[20:]}</p><p>{TWO}</p></article>"
    for boilerplate in (
        '<span class="ad">Buy <b>now</b></span>',
        '<span class="sr-only">opens a window</span>',
        '<i aria-hidden="true">icon</i>',
        "<svg><svg><text>a</text></svg><foreignObject><div>b</div></foreignObject></svg>",
    )
}
PAGES["behind a dialog"] = (
    f'<div aria-hidden="true"><nav>{LINKS}</nav><main>{STORY}</main></div><dialog>Hi</dialog>'
)


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a &amp;amp; <b>b</b>c&nbsp;\n d&#x21;<p>e<br>f",
            ["a &amp; bc d!", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a < b <3",
            ["a < b <3"],
        ),
        (
            '<p title="a>b">x<span style="display: none">y<span>y</span>y</span>z</div></i>w<a href="',
            ["xz", "w"],
        ),
        ("a<svg/>b<svg><text>c</text></svg>d<!-- open", ["abd"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        ("<a " * 50_000 + ">x" + "<" * 50_000, ["x" + "<" * 50_000]),
    ],
    ids=[
        "references",
        "embedded matter",
        "broken tags",
        "open comment",
        "endless numbers",
        "hostile",
    ],
)
def test_parse_extracts_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


def test_sum_product_matches_brute_force_enumeration():
    forest = Forest([parse("<div><p>a</p>b</div>c"), parse("d")])
    nodes = np.arange(len(forest.parent))
    potentials = np.random.default_rng(0).normal(size=(3, 3, len(nodes)))
    joint = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=len(nodes))):
        indices = np.where(forest.is_root, FRAME, states[forest.parent]), states, nodes
        joint[indices] += np.exp(potentials[indices].sum())
    log_partition, pair_marginals = sum_product(forest, potentials)
    assert np.exp(log_partition) == pytest.approx(joint[:, :, 0].sum())
    assert pair_marginals == pytest.approx(joint / joint[:, :, 0].sum())


def test_page_texts_plan_extracts_article_text(spark, data_root):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = pq.read_table(data_root / "sf0.1/pages.parquet").to_pylist()
    result = plans.page_texts(spark, str(data_root / "sf0.1")).drop("confidence")
    assert result.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert_rows_equal(
        result,
        [
            (
                page["page_id"],
                page["url"],
                text := extract_article(page["html"]),
                len(text),
            )
            for page in pages
        ],
    )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    df = create_local_dataframe(spark, PAGES.items(), "name string, html string")
    extracted_df = extract_main_text(df, model, keep=["name"]).drop("confidence")
    assert dict(rows(extracted_df)) == dict.fromkeys(PAGES, STORY_TEXT)


def test_extracts_body_when_headline_is_in_separate_section(spark, model):
    page = f"""<nav>{LINKS}</nav><section><h1>A title</h1></section>
        <section><div><p>{ONE}</p><p>{TWO}</p></div></section><footer>{LINKS}</footer>"""
    ((text, _),) = rows(
        extract_main_text(
            create_local_dataframe(spark, [(page,)], "html string"), model, keep=()
        )
    )
    assert text.removeprefix("A title\n") == f"{ONE}\n{TWO}"


def test_accuracy_on_held_out_layouts(spark, model):
    extracted_df = extract_main_text(
        generate_synthetic_pages(spark, 400, seed=1), model, keep=["main_text"]
    )
    assert extracted_df.filter("text = main_text").count() >= 0.93 * 400


def test_handles_edge_case_rows_and_empty_input(spark, model):
    large_page = f"<nav>{LINKS}</nav><article>{'<p>Yes.' * 50_000}</article>"
    records = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, None, large_page),
        (3, "v", f"<nav>{LINKS}</nav>"),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, "page_id long, text string, html string")
    )
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, "\n".join(["Yes."] * 50_000)),
        (3, ""),
    ]
    assert_rows_equal(
        extract_main_text(df, model, keep=df.columns).select("page_id", "text"),
        expected,
    )
    assert rows(extract_main_text(df.limit(0), model, keep=["page_id"])) == []


def test_training_labels_determine_extracted_content(spark):
    labelled_pages = [
        (f"<article>{ONE}</article><aside>note {i}</aside>", f"note {i}")
        for i in range(9)
    ]
    df = create_local_dataframe(
        spark, [*labelled_pages, (None, None)], "html string, main_text string"
    )
    extracted_df = extract_main_text(
        df, train_extractor(df, max_pages=6), keep=["main_text"]
    )
    assert extracted_df.filter("text != coalesce(main_text, '')").count() == 0
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(df.limit(0))
