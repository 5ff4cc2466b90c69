import random
import re
from html import escape, unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlens.llm import html_text
from formlens.llm.html_text import (
    extract_main_text,
    extract_article_text,
    page_texts,
    surges_and_dives,
)
from formlens.runtime import create_small_dataframe
from tests.llm.support import random_text, with_conflicting_columns

# The pages below are synthetic test data.
FIRST = random_text(40, 1)
SECOND = random_text(30, 2)
CHATTER = random_text(80, 3)
ARTICLE_BLOCKS = [
    "<h1>Title</h1>",
    f"<p>{FIRST}</p>",
    "<h2>Part</h2>",
    f"<p>{SECOND}</p>",
    "<p>End.</p>",
]
BODY = "".join(ARTICLE_BLOCKS)
LEAD = "".join(ARTICLE_BLOCKS[:2])
REST = "".join(ARTICLE_BLOCKS[2:])
TEXT = f"Title\n{FIRST}\nPart\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>A section of the site</a>" * 12 + "</ul>"
HEAD = "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x='</p><p>no'</script></head>"
FRAGMENTS = [
    "<",
    ">",
    "</",
    "<![",
    "<!--",
    "&#",
    "9" * 5_000,
    "p",
    "a",
    "div",
    "li",
    " ",
    "x=",
    '"',
]

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article>"
    f"<aside>{CHATTER}</aside><footer>c</footer>",
    "classes": f"<div class='cookie-notice'>{CHATTER}</div><div class='has-sidebar'>{BODY}</div>"
    f"<div id=comments>{CHATTER}</div>",
    "unmarked": f"<div><div>Welcome</div>{MENU}</div><div><div>{BODY}</div></div><div><div>Imprint 2020</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}</table><div>Last changed today</div>",
    "wrapped in a form": f"<form><label>Search</label><article>{BODY}</article><button>Go</button></form>",
    "comments as articles": f"<main><article>{BODY}"
    f"<section class=userComments><article>{CHATTER}</article></section></article>",
    "teaser": f"<article>{BODY}</article><article><p>Read this next</p></article>",
    "hidden": f"<article>{BODY}<p hidden>no</p><div style='display: none'>no</div><!-- <p>no --></article>",
    "broken off": f"<nav>{MENU}</nav></div></span><article>{BODY}<p",
    "article's header": f"<article><header>{BODY.replace('</h1>', '</h1>by someone</header>')}</article>",
    "advert inside": f"<div>{BODY.replace('<h2>', '<div class=ad>Buy</div><h2>')}</div>",
    "advert inside, without any box": BODY.replace(
        "<h2>", f"<aside>{MENU}{CHATTER}</aside><h2>"
    ),
    "wrapper named after the sidebar": f"<div class=content-sidebar-wrap><article>{BODY}</article>{MENU}</div>",
    "wrapper with a clear name": f"<div class=sidebar-right><div>{BODY}</div></div>",
    "article open to comments": f"<article class='post comments-open'>{BODY}</article>",
    "section on a social topic": f"<article>{LEAD}<section id=social-impact>{REST}</section></article>",
    "only the teaser is declared": f"<div>{BODY}</div><article><h1>Read next</h1></article>",
    "a section for each block": f"<main>{''.join(f'<section><div>{part}</div></section>' for part in ARTICLE_BLOCKS)}</main>",
    "boxes around each block": MENU
    + "".join(f"<div><div><div>{part}</div></div></div>" for part in ARTICLE_BLOCKS),
    "unmarked comment": f"<div>{BODY}</div><div><p>{CHATTER * 3}</p></div>",
    "unmarked comment in the content": f"<main><div>{BODY}</div><div>{CHATTER * 3}</div></main>",
    "comment list in the article": f"<article>{BODY}<ol class=comment-list><li>{CHATTER * 3}</ol></article>",
    "headline before the article": f"<div>{ARTICLE_BLOCKS[0]}</div><article>{''.join(ARTICLE_BLOCKS[1:])}</article>",
    "rows of a grid": f"<div><div class=row>{''.join(ARTICLE_BLOCKS[:4])}</div><div class=row>{ARTICLE_BLOCKS[4]}</div></div>",
    "notice with an unusual name": f"<div class=cookie-law-info>{SECOND}</div>{BODY}",
    "site name as a headline": f"<div><header><h1>Site</h1></header>{BODY}<footer>c</footer></div>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_removes_boilerplate(name):
    assert extract_article_text(f"{HEAD}<body class='sidebar'>{LAYOUTS[name]}") == TEXT


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#x41;&eacute; <b>c</b>d <a href=x>e</a> </p>",
            "a b &lt; Aé cd e",
        ),
        (
            "<article><p><b>one<br><p>two</b> more</p><ul><li>x<li>y</ul></article>",
            "one\ntwo more\nx\ny",
        ),
        (
            f"<div class=ad>{CHATTER}</div><article><h1>Hi</h1></article><div>{CHATTER}</div>",
            "Hi",
        ),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav>", ""),
    ],
)
def test_blocks_are_decoded_and_joined(html, text):
    assert extract_article_text(html) == text


def test_spans_extend_from_density_rise_to_drop():
    weights = [9, 0, 0, 0, 5, 60, 0, 0, 70, 3, 0, 0, 0, 20, 0, 0, 0, 90]
    assert list(surges_and_dives(weights, window=3, surge=50)) == [(4, 10), (17, 18)]


def reference_line_blocks(html, window=3, threshold=120):
    """Extract text by line-block density over source lines. Assumes each layout tag is on its own line."""
    lines = [
        unescape(re.sub(r"<a .*?</a>|<.*?>", "", line)) for line in html.split("\n")
    ]
    block_lengths = [
        sum(map(len, lines[start : start + window])) for start in range(len(lines))
    ]
    start = stop = next(
        i for i, length in enumerate(block_lengths) if length >= threshold
    )
    while start and block_lengths[start - 1]:
        start -= 1
    while stop < len(block_lengths) and block_lengths[stop]:
        stop += 1
    return "\n".join(filter(None, lines[start:stop]))


@pytest.mark.parametrize("seed", range(40))
def test_generated_layouts_without_hints_match_line_block_reference(seed):
    rng = random.Random(seed)

    def wrap_in_divs(lines):
        depth = rng.randint(2, 4)
        return ["<div>"] * depth + lines + ["</div>"] * depth

    def make_boilerplate():
        template = rng.choice(
            ["<div>{}</div>", "<p>{}</p>", "<li><a href=/x>{}</a></li>"]
        )
        return wrap_in_divs(
            [
                template.format(random_text(2, rng.random()))
                for _ in range(rng.randint(2, 9))
            ]
        )

    blocks = [
        random_text(3, seed),
        *(
            f"{random_text(n_words, seed)} <&>"
            for n_words in rng.sample([1, 4, 12, 40, 90], 4)
        ),
    ]
    tags = [
        rng.choice(["h1", "h2", "p"]),
        *rng.choices(["p", "div", "blockquote"], k=4),
    ]
    sections = [make_boilerplate() for _ in range(rng.randint(1, 5))]
    sections.insert(
        rng.randint(0, len(sections)),
        wrap_in_divs(
            [f"<{tag}>{escape(block)}</{tag}>" for tag, block in zip(tags, blocks)]
        ),
    )
    html = "\n".join(line for lines in sections for line in lines)
    assert (
        extract_article_text(html)
        == extract_article_text(html.replace("\n", ""))
        == reference_line_blocks(html)
        == "\n".join(blocks)
    )


def test_density_filter_trims_every_sample_page(spark, data, monkeypatch):
    filtered = dict(page_texts(spark, data).select("page_id", "text").collect())
    monkeypatch.setattr(
        html_text, "surges_and_dives", lambda weights, *_: [(0, len(weights))]
    )
    for page_id, full_text in (
        page_texts(spark, data).select("page_id", "text").collect()
    ):
        assert filtered[page_id] in full_text and filtered[page_id] != full_text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_text_for_every_row_without_truncation(spark):
    def extract(rows):
        pages = with_conflicting_columns(
            create_small_dataframe(spark, rows, "page_id long, url string, html string")
        )
        return list(map(tuple, extract_main_text(pages).collect()))

    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>𠮷")] * 2,
        (3, "u", "<div><b><p>word" * 20_000),
    ]
    texts = ["", "", "𠮷", "𠮷", "\n".join(["word"] * 20_000)]
    assert extract(rows) == [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts)
    ]
    assert extract([]) == []
