"""Test main text extraction on synthetic HTML pages with known article content."""

import pytest

from tallyhouse.llm.html_extraction import extract_main_text, main_text
from tests.llm.support import (
    collect_and_check_passthrough,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows
from tests.support.tables import make_df

ONE, TWO, OTHER = (
    f"{generate_prose(seed, 15)}, {generate_prose(seed + 10, 15)}." for seed in range(3)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
MENU = "<ul>" + f"<li><a href='/'>{OTHER}</a>" * 8 + "</ul>"
COMMENTS = f"<p>{OTHER}</p>" * 12

LAYOUTS = {
    "semantic": f"<header>{OTHER}</header><nav>{MENU}</nav><article>{BODY}</article>"
    f"<aside>{COMMENTS}</aside><footer>{OTHER}</footer>",
    "named": f"<div id='cookieNotice'>{OTHER}</div><div class='has-sidebar'><div class=post>{BODY}"
    f"</div><div class='sidebar'>{COMMENTS}</div></div><div id='comments'>{COMMENTS}</div>",
    "unnamed": f"<div>{MENU}</div><div><div>{BODY}</div></div><div>All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint</table>",
    "split": f"<div><h1>Title</h1><div><p>{ONE}</div><div>{MENU}</div><div><p>{TWO}</div></div>",
    "inside_a_form": f"<form><nav>{MENU}</nav><main>{BODY}</main><button>Send</button></form>",
    "misleading_frame": f"<div class='page sidebar-left'><div class=post><header><h1>Title</h1>"
    f"</header><div class=post-meta>By Ana</div><div class=post-body><p>{ONE}<p>{TWO}</div></div>",
    "comments_as_articles": f"<header><h1>Site</h1></header><div>{BODY}</div><div id=comments>"
    f"<article>{COMMENTS}</article></div>",
    "furniture_inside": f"<article><header><h1>Title</h1><p>Posted today</p></header><p>{ONE}"
    f"<span class=ad>Buy</span><div class='ad-slot'>{OTHER}</div><p hidden>{OTHER}<p>{TWO}</p>"
    f"{MENU}<form>{OTHER}</form><section class=comments>{COMMENTS}</section></article>",
    "scripts": "<head><title>No</title><style>p>a{}</style><script>a='</p><p>no'</script></head>"
    f"<!-- <p>no</p> --><ARTICLE data-x='a>b'>{BODY}<script>unfinished",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == f"Title\n\n{ONE}\n\n{TWO}"


def test_preserves_all_article_blocks_in_order():
    html = (
        "<article><h2>A &amp; B</h3><p><b>Op<i>en</i><br>line<p> x&nbsp;\n y &lt;p&gt; &#x1F600;"
        "</p>loose <a href=/>link</a> 1 < 2<ul><li>one<li>two</ul><pre>a\n b</pre></article>"
    )
    expected_blocks = [
        "A & B",
        "Open line",
        "x y <p> 😀",
        "loose link 1 < 2",
        "one",
        "two",
        "a b",
    ]
    assert main_text(html) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize(
    "broken",
    [
        "<div>",
        "<b><p>",
        "</p>",
        "<a ",
        "<!--",
        "<![x]>",
        "<a b='",
        "<script ",
        "<p><a>",
    ],
)
def test_handles_very_long_malformed_markup(broken):
    assert main_text(f"<p>{ONE}</p>{broken * 30_000}") == ONE


def test_edge_case_rows_and_empty_table(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "bare text": "bare text",
        f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        f"<p>{ONE}" * 10_000: "\n\n".join([ONE] * 10_000),
    }
    schema = "page_id long, html string, text string"
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, html, "replaced") for html in expected] * 2, schema)
    )
    actual = collect_and_check_passthrough(extract_main_text(pages_df))
    assert_same_rows(
        [(row["html"], row["text"]) for row in actual], [*expected.items()] * 2
    )
    assert (
        collect_and_check_passthrough(extract_main_text(make_df(spark, [], schema)))
        == []
    )


def test_keeps_content_with_boilerplate_like_ids_and_classes():
    html = (
        '<article><h2 id="related-work">Related work</h2><p>Others, too, have counted sheep.</p>'
        '<pre><code>n += 1 <span class="token comment"># one more</span></code></pre></article>'
    )
    expected_blocks = [
        "Related work",
        "Others, too, have counted sheep.",
        "n += 1 # one more",
    ]
    assert main_text(html) == "\n\n".join(expected_blocks)


def test_microdata_distinguishes_article_from_comments():
    article_text = "The bridge, at last, is open again."
    comment_text = "Well, well, well, about time, I say. "
    html = (
        f'<div itemprop="articleBody"><p>{article_text}</p></div>'
        f'<div itemprop="comment"><p>{comment_text * 9}</p></div>'
    )
    assert main_text(html) == article_text
