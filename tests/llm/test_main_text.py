import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from tests.llm.corpus import make_df, prose
from tests.support import collect_sorted

BLOCKS = ["A title", prose(1, 60), "Short.", prose(2, 90), prose(3, 40), "The end."]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LEAD = f"<p>{BLOCKS[1]}</p>"
REST = "".join(f"<p>{block}</p>" for block in BLOCKS[3:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a></li>' for n in range(10, 18))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><span>{prose(n, 1)}</span><p>{prose(n, 45)}</p></div>" for n in range(20, 26)
)

LAYOUTS = {
    "semantic tags": f"""<html><head><title>x</title><style>p {{}}</style><script>var t = "</p>";</script></head><body>
        <header><h1>Site</h1><nav>{LINKS}</nav></header><div class="cookieNotice">{prose(4, 80)}</div>
        <main><article><header><h1>A title</h1><p>By someone</p></header>{BODY}<form><p>{prose(5, 30)}</p></form>
        <article><p>{prose(6, 50)}</p></article></article><section id="comments">{COMMENTS}</section></main>
        <aside><p>{prose(7, 200)}</p></aside><footer>{prose(8, 40)}</footer></body></html>""",
    "meaningless classes": f"""<div class="k1">{LINKS}</div><div class="k2">{prose(4, 25)}</div><div class="k3">
        <div class="k4"><h1>A title</h1>{BODY}<div class="k9">Sponsored</div>{LINKS}</div>
        <div class="k5">{LINKS}<p>{prose(7, 30)}</p></div></div><div class="k6">{COMMENTS}</div>""",
    "comments in the same box": f"<div>{LINKS}</div><div><h1>A title</h1>{BODY}<div>{COMMENTS}</div></div>",
    "a misleading class": f'<article class="tag-social"><h1>A title</h1>{BODY}</article><div>{COMMENTS}</div>',
    "table layout": f"<table><tr><td>{LINKS}<td><h1>A title</h1>{BODY}<tr><td>{prose(8, 12)}</table>",
    "title above the text": f'<div>{LINKS}</div><h1>A title</h1><div class="k">{BODY}</div><div>{prose(8, 9)}</div>',
    "split by an advert": f"""<div>{LINKS}</div><div><div class="k"><h1>A title</h1><p>{BLOCKS[1]}<p>Short.</div>
        <div class="ad">{prose(4, 70)}</div><div class="k"><p>{BLOCKS[3]}<p>{BLOCKS[4]}<p>The end.</div></div>""",
    "a block for each paragraph": f"<div>{LINKS}</div><div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>",
    "all inside a form": f'<form><div class="with-sidebar">{LINKS}<div><h1>A title</h1>{BODY}</div></div></form>',
    "a lower title and a class that names a neighbour": f"""<div class="content has-sidebar"><h2>A title</h2>{BODY}
        </div><div class="sidebar"><p>{prose(7, 30)}</p></div>""",
    "a lower title and classes that name subjects": f'<article class="tag-ads category-social"><h2>A title</h2>{BODY}',
    "a lower title inside a form": f"<form>{LINKS}<div><h2>A title</h2>{BODY}</div></form>",
    "a lower title in the article's header": f"<article><header><h2>A title</h2><p>By someone</p></header>{BODY}",
    "a byline set as a heading": f"<article><header><h1>A title</h1><h5>By someone</h5></header>{BODY}",
    "a title in the header of main": f"{LINKS}<main><header><h1>A title</h1></header>{BODY}</main>",
    "comments under a heading": f"<div><h1>A title</h1>{BODY}<h3>6 Comments</h3><h4>Someone</h4>{COMMENTS}</div>",
    "comments longer than the article": f"""<div><h1>A title</h1>{BODY}</div>
        <div><h2>Kommentare (2)</h2><p>{prose(4, 900)}</p><p>{prose(5, 900)}</p></div>""",
    "a lead above the body's box": f"{LINKS}<div><h1>A title</h1>{LEAD}<div><h2>Short.</h2>{REST}</div></div>",
    "unlike boxes in main": f"""<main><h1>A title</h1><div class="k1">{LEAD}<p>Short.</p></div>
        <div class="k2">{REST}</div><div class="k3">{LINKS}<p>{prose(7, 60)}</p></div></main>""",
    "an advert inside a line": f'<article><h1>A <span class="ad">Buy now</span>title</h1>{BODY}</article>',
    "line breaks only": "<br>\n<br>".join(BLOCKS),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<article><p><b>Fish &amp;amp;\n\t chips&nbsp;<br><p>un<i>bro</i>ken<br><a href=/>&#233;&lt;</a><!-- no -->"
    assert (
        main_text(html + "<span hidden>no</span><button>no</button>!")
        == "Fish &amp; chips\nunbroken é<!"
    )


def test_ignores_long_boilerplate_when_article_is_short_or_empty():
    page = f'<nav>{LINKS}</nav><div class="ad">{prose(1, 300)}</div><article>{{}}</article><footer>{prose(2, 50)}'
    assert main_text(page.format("<h1>Hi</h1><p>Hi")) == "Hi\nHi"
    assert main_text(page.format("")) == ""


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    density = gaussian_smooth(np.array([2, 3, 2, 1, 2, 300, 4, 250, 2, 1, 2, 3.0]), 1.0)
    is_dense = density >= cluster_threshold(density)
    assert is_dense[5:8].all() and not is_dense[:3].any() and not is_dense[10:].any()


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <article> </article> <h1> <svg> </svg> <br> <hr> </hr> <b> </b> <header>"
HTML_FRAGMENTS += (
    " <p/> <![x]> <!-- <script> </html> & < word <main> <form> <h2> </h2> Comments"
)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), "<p hidden>", "<a href>", " "]),
        max_size=30,
    )
)
def test_malformed_markup_returns_trimmed_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = prose(1, 100_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>😀 é"),
        (2, "<p>😀 é"),
        (3, "<div>" * 20_000 + long_text),
    ]
    schema = "page_id long, html string, text int, n_chars string"
    result_df = extract_main_text(
        make_df(spark, [(*row, 0, "old") for row in rows], schema)
    )
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "😀 é", 3),
        (2, "😀 é", 3),
        (3, long_text, len(long_text)),
    ]
    assert collect_sorted(result_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(make_df(spark, [], schema)).collect() == []
