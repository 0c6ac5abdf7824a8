"""Tests for main-text extraction on synthetic pages with common site layouts."""

import random
import re
import statistics
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuelight.llm import extraction
from queuelight.llm.extraction import (
    extract_main_text,
    fused_ratios,
    main_text,
    build_tag_paths,
)
from queuelight.llm.markup import Page
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import make_df, rows_of

LAYOUTS = {
    "semantic tags": """<header><h1><a href=/>Site</a></h1><p>{short}</p></header><nav>{menu}</nav><main><article>
        {article}<footer>{short}</footer></article><section id=comments><h2>Said</h2>{comments}</section></main>
        <aside><p>{long}</p><p>{long}</p></aside><footer><p>{long}</p></footer>""",
    "named containers": """<div id=cookieBanner><p>{long}</p></div><div class="page has-sidebar"><div class=top-menu>
        {menu}</div><div class=post-body>{article}</div><div class=sidebar><p>{long}</p></div>
        <div class=user_comments>{comments}</div></div><div class=site-footer>{long}</div>""",
    "meaningless names": """<div class=x1>{menu}</div><div class=x2><div class=x3>{article}</div>
        <div class=x4><h3>More</h3>{menu}<p>{short}</p></div><div class=x5>{comments}</div></div>
        <div class=x6><p>{short}</p></div>""",
    "no names": """<div>{menu}</div><div><div>{article}</div><div><h3>About</h3><p>{short}</p></div></div>
        <div><p>{short}</p></div>""",
    "table": """<table><tr><td colspan=2>{short}<tr><td>{menu}<td>{article}<td><p>{short}
        <tr><td>{short}</table>""",
    "one form around everything": """<form><nav>{menu}</nav><div id=text>{article}</div>
        <footer><p>{long}</p></footer></form>""",
}
HTML_FRAGMENTS = "< > / <!-- --> ' = & x, <p> </p> <li> <td> <a </a> <nav> <article> <svg> <h1>".split()
BOILERPLATE_SNIPPETS = [
    "<div class='ad-slot'><p>Buy now, pay later, and never look back.</p></div>",
    "<aside><p>Read also: something else, entirely.</p></aside>",
    "<script>document.write('<p>Not, shown.</p>')</script><!-- <p>Nor, this.</p> -->",
    "<form><p>Get our letter, every day.</p><input><button>Go</button></form>",
    "<p hidden>Unseen.</p><div style='display: none'><p>Unseen, too.</p></div>",
    "<ul><li><a href=/a>Share this</a><li><a href=/b>Print this</a></ul>",
]
# Uppercase placeholders are article content: {H} heading, {P} paragraph, {S} sentence. Lowercase ones are boilerplate.
MISLEADING_LAYOUTS = {
    "a subject among the classes": "<article class='post topic-legal'><h2>{H}</h2><p>{P}<p>{P}</article>",
    "a state among the classes": "<h1>{H}</h1><article class='post comments-open'><p>{P}<p>{P}</article>",
    "subjects as ids": """<article><h1>{H}</h1><p>{P}<p>{P}<section id=side-effects><h2>{H}</h2><p>{P}</section>
        <section id=legal-history><h2 id=legal-terms>{H}</h2><p>{S} {S}</section>
        <section id=comments><h2>{h}</h2><p>{p}</section></article>""",
    "a long text in a marked box": "<div class=legal-text><h2>{H}</h2>"
    + "<p>{P}" * 12
    + "</div><div><p>{h}</div>",
    "the headline in a header": """<div class=entry-header><h1>{H}</h1></div>
        <div class=entry-content><p>{P}<p>{P}</div>""",
    "the headline among links": """<article><div><h1>{H}</h1><ul><li><a href=/a>{p}</a><li><a href=/b>{p}</a></ul></div>
        <p>{P}</article>""",
    "the headline beside the body": "<main><h1>{H}</h1><p>{S}</p><div class=body><h2>{H}</h2><p>{P}<p>{P}</div></main>",
    "the name of the site": "<div class=top><h1>{h}</h1></div><article><h2>{H}</h2><p>{P}<p>{P}</article>",
    "paragraphs as boxes": "<article><h1>{H}</h1><p>{P}</p><div>{S}</div><p>{P}</p><div class=text>{P}</div></article>",
    "a body in boxes": "<article><h1>{H}</h1><p>{S}</p>"
    + "<div class=block><p>{P}<p>{S}</div>" * 4
    + "</article>",
    "small parts in named boxes": """<article><h1>{H}</h1><p>{P}</p><div class=title><h2><span id=Legal>{H}</span></h2>
        </div><p>{P}</p><div class=scroll><table><tr><td>{H}<td>{H}</table></div><div class=list><ul><li>{H}</ul></div>
        <div class=code><pre>{H}</pre></div><div class=code><pre>{H}</pre></div></article>""",
    "headings that link": "<article><h1>{H}</h1><p>{P}<h2><a href=#two>{H}</a></h2><p>{P}</article>",
    "inline adverts": """<article><h1>{H}</h1><p>{P}<span class=ad>{s}</span></p><span class=ad>{s}</span>
        <pre><span class=comment>{S}</span></pre><span class=ad-slot><a href=/>{s}</a></span><p>{P}</article>""",
    "comments in the article": "<article><h1>{H}</h1><p>{P}<p>{P}</p><div class=x5><h3>{h}</h3>"
    + "<div class=x9><b>{h}</b><p>{p}</p></div>" * 20
    + "</div></article>",
    "two comments": "<article><h1>{H}</h1><p>{P}</p>"
    + "<div id=k1><p>{p}<p class=k2>{h}</div>" * 2
    + "</article>",
    "unsigned comments": "<article><h1>{H}</h1><p>{P}<p>{P}<p>{P}"
    + "<div class=x9><p>{s}</div>" * 4
    + "</article>",
}


def filled(template, rng):
    """Render the template between a menu and a footer, and return the HTML and the expected article blocks."""
    expected = []
    length_ranges = {"h": (2, 5), "s": (8, 14), "p": (30, 90)}

    def fill_placeholder(match):
        text = " ".join(
            prose(rng, rng.randint(*length_ranges[match[1].lower()]))
        ).rstrip(",.") + "." * (match[1] not in "Hh")
        expected.extend([text] if match[1].isupper() else [])
        return text

    body = re.sub(
        r"\{(\w)}",
        fill_placeholder,
        "<nav><a href=/>{h}</a></nav>" + template + "<footer><p>{p}</p></footer>",
    )
    return f"<html><body>{body}</body></html>", expected


@pytest.mark.parametrize("layout", MISLEADING_LAYOUTS)
def test_extracts_article_from_misleading_layouts(layout):
    rng = random.Random(layout)
    for _ in range(40):
        page, expected = filled(MISLEADING_LAYOUTS[layout], rng)
        assert main_text(page).replace("\n\n", " ") == " ".join(expected)


def test_relies_on_path_ratios_without_semantic_hints(monkeypatch):
    page, expected = filled(
        "<div><p>{s}<p>{h}</div><div><p>{P}<p>{P}</div><div><p>{h}<p>{h}</div>",
        random.Random(1),
    )
    assert main_text(page).split("\n\n") == expected
    monkeypatch.setattr(extraction, "fused_ratios", lambda path: 1.0)
    assert len(main_text(page).split("\n\n")) == 6


def test_path_scores_match_naive_tree_traversal():
    rng = random.Random(2)

    def make_subtree(depth):
        tag = rng.choice(
            ["blockquote", "section", "figure"] if depth else ["p", "h2", "pre"]
        )
        children = (
            [make_subtree(rng.randrange(depth)) for _ in range(4)]
            if depth
            else prose(rng, rng.randint(1, 40))
        )
        return f"<{tag}>{' '.join(children)}</{tag}>"

    def walk(parent, path):
        for node in parent:
            yield from (
                walk(node, (*path, node.tag))
                if len(node)
                else [((*path, node.tag), parent, node.text)]
            )

    def get_tags(path):
        return (*get_tags(path.parent), path.tag) if path.parent else ()

    source = make_subtree(5) + make_subtree(5)
    leaves_by_path = defaultdict(list)
    expected = {}
    for path, parent, text in walk(
        ElementTree.fromstring(f"<body>{source}</body>"), ()
    ):
        leaves_by_path[path].append((parent, text))
    for path, leaves in leaves_by_path.items():
        text, spread = (
            "".join(text for _, text in leaves),
            len(leaves) ** 0.25 * len(dict(leaves)) ** 0.75,
        )
        totals = [len(text), text.count(",") + text.count(".") + 1 + len(text) / 200]
        expected[path] = statistics.geometric_mean(
            [*totals, *(total / spread for total in totals)]
        )
    actual = {
        get_tags(path): fused_ratios(path)
        for path in build_tag_paths(Page(source, lambda names: False))
        if path.blocks
    }
    assert len(expected) > 20 and actual == pytest.approx(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    rng = random.Random(layout)

    def make_text(min_words, max_words):
        return " ".join(prose(rng, rng.randint(min_words, max_words)))

    for _ in range(40):
        parts = [("<h1>{}</h1>", make_text(3, 8))] + [
            ("<p>{}</p>", make_text(30, 90)) for _ in range(rng.randint(2, 6))
        ]
        for template in (
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote><p>{}</p></blockquote>",
            "<p class=end>{}</p>",
        ):
            parts.insert(rng.randint(1, len(parts)), (template, make_text(1, 6)))
        sections = {
            "article": "".join(
                template.format(block) + rng.choice(["", *BOILERPLATE_SNIPPETS])
                for template, block in parts
            ),
            "menu": "<ul>"
            + "".join(f"<li><a href='/{n}'>{make_text(1, 9)}</a>" for n in range(12))
            + "</ul>",
            "comments": "".join(
                f"<div class=x9><b>{make_text(1, 2)}</b><p>{make_text(10, 60)}</p></div>"
                for _ in range(8)
            ),
        }
        body = LAYOUTS[layout].format(
            short=make_text(5, 25), long=make_text(100, 400), **sections
        )
        page = f"<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style></head><body>{body}"
        assert main_text(page).split("\n\n") == [block for _, block in parts]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>Fish &amp; chips,\n  &#8364;5 &lt;b&gt; caf&eacute;&#x21;</p>",
            "Fish & chips, €5 <b> café!",
        ),
        (
            "<p>un<b>bro</b>ken, <a href='a>b'>link</a> and more text</p>",
            "unbroken, link and more text",
        ),
        ("<div>one,<br>line.<br> <br>Next, one.</div>", "one, line.\n\nNext, one."),
        ("<P><b>Never closed.<P>Nor this, 1 < 2", "Never closed.\n\nNor this, 1 < 2"),
        ("<p>Cut off.</p><script>var a = '<p>", "Cut off."),
        ("<p>Cut off.<a href='x", "Cut off."),
        (
            "<article><header><h1>Head</h1></header><p>Body, at length.</p></article>",
            "Head\n\nBody, at length.",
        ),
        (
            "<article><table><tr><td>1<td>2</table><p>Two figures, small.</p></article>",
            "1\n\n2\n\nTwo figures, small.",
        ),
        (
            "<nav><a href=/>Home</a></nav><div class=ad>Buy, now.</div><article></article><footer>Us.</footer>",
            "",
        ),
        ("<ul><li><a href=/>Home</a><li><a href=/b>Back</a></ul>", ""),
        (
            "<div id=a><h2>Head</h2><div>One, two.</div><div>Six, ten.</div></div><p>x",
            "Head\n\nOne, two.\n\nSix, ten.",
        ),
        (
            "<div class=story><p>Brief, but it.</div><div class=commentbox><p>Longer, by far, so</div>",
            "Brief, but it.",
        ),
        ("just text", "just text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=lambda value: value[:24],
)
def test_splits_blocks_and_handles_malformed_html(page, expected):
    assert main_text(page) == expected


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text(" ".join(fragments)).split("\n\n")
    )


def test_preserves_all_rows_without_truncating_text(spark):
    blocks = [f"Paragraph {n}, of many." for n in range(50_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>Twice."),
        (None, "<p>Twice."),
        (3, "<p>" + "<p>".join(blocks)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows)
    ).withColumnRenamed("row", "text")
    expected = [
        (None, "Twice."),
        (None, "Twice."),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(blocks)),
    ]
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == expected
