import re

import pytest

from tunedeck.llm.html_text import extract_main_text, main_text, text_blocks

# Made-up pages.
LONG = "A sentence, with some length to it, that says one thing after another. " * 4
PAGES = {
    f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy, now. {LONG}</div>"
    f"<article><h1>Head &amp; line</h1><p><b>Bold{LONG}<br><p>Next\n  one&nbsp;two</p><p>Short</p></article><footer>&copy; x</footer></body></html>":
        f"Head & line\nBold{LONG.strip()}\nNext one two\nShort",
    f"<body><div id=main><h2>Title</h2><div><p>{LONG}</p><ul><li>one<li>two, three</ul></div></div><div class='side-bar sidebar'><p>{LONG}</p></div>"
    f"<section id='comments'><p>{LONG}</p></section><form><p>{LONG}</p></form><script>if (a<b) '<p>no</p>'</script></body>":
        f"Title\n{LONG.strip()}\none\ntwo, three",
    f"<body><div class='layout has-sidebar'><div class=menu>{'<a href=x>A page of the site</a> ' * 99}</div><article><p>{LONG}</p></article>"
    f"<div class=sidebar><p>Other, news.</p></div></div></body>": LONG.strip(),
    f"<body><form><div id='content-with-comments'><p>{LONG}</p><p>{LONG}</p><div id=comments><p>{LONG}</p></div></div></form></body>":
        f"{LONG.strip()}\n{LONG.strip()}",
    f"<body><article><div class='text share-enabled'><p>{LONG}</p></div></article><div id=comments><p>{LONG * 3}</p></div></body>": LONG.strip(),
    "<p>only &lt;this&gt; &eacute; 5 < 6 &am": "only <this> é 5 < 6 &am",
    "no markup at all": "no markup at all",
    "<article><!-- <p>gone</p> --><p>kept</p><div class=\"cookie-notice\">ok?</div></article>": "kept",
    "<p a='\"": "<p a='\"",
    "": "",
    None: "",
}


CELLS = [f"cell {i}" for i in range(60)]
SHORT = {
    "table": "<table><tbody>" + "".join(f"<tr><td>{c}</td></tr>" for c in CELLS) + "</tbody></table>",
    "nested list": "<ul><li><ul><li><ul>" + "".join(f"<li>{c}</li>" for c in CELLS) + "</ul></li></ul></li></ul>",
    "list in a div": "<div><div><ul>" + "".join(f"<li>{c}</li>" for c in CELLS) + "</ul></div></div>",
}


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div><div>{}</div></div>", "<main><section>{}</section></main>"])
@pytest.mark.parametrize("kind", SHORT)
def test_short_text_among_paragraphs_stays(kind, around):
    links = "<div><table><tr><td><ul><li><a href=x>Other page</a></ul></table></div>"
    page = f"<body>{links}{around.format(f'<p>{LONG}</p>' * 10 + SHORT[kind])}</body>"
    text = main_text(page).split("\n")
    assert text[-70:] == [LONG.strip()] * 10 + CELLS
    assert len(text) == 70 or around.startswith("<div>")


LINKS = "<ul>" + "".join(f"<li><a href=/{i}>Another page {i}</a></li>" for i in range(30)) + "</ul>"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div><div>{}</div></div>", "<section>{}</section>"])
def test_ratios_find_an_article_without_names(around):
    body = f"<h1>Title</h1><p>{LONG}</p><p>{LONG * 3}</p><ul><li>a point</li></ul><p>{LONG}</p>"
    page = f"<body><div>{LINKS}</div><div>Buy now.</div>{LINKS}{around.format(body)}<div><div>All rights reserved</div></div>{LINKS}</body>"
    article = ["Title", LONG.strip(), (LONG * 3).strip(), "a point", LONG.strip()]
    assert main_text(page).split("\n") == article
    assert len(text_blocks(page)) == 97


def test_links_between_paragraphs_are_a_menu_but_not_within_an_article():
    page = f"<body><{{0}}><p>{LONG}</p>{LINKS}<p>{LONG}</p></{{0}}></body>"
    assert main_text(page.format("div")).split("\n") == [LONG.strip()] * 2
    assert len(main_text(page.format("article")).split("\n")) == 32


@pytest.mark.parametrize("name", ["discussion", "related-work", "search-results"])
@pytest.mark.parametrize("around", ["article", "div"])
def test_sections_with_doubtful_names_stay(name, around):
    section = f"<section id='{name}'><h2>Heading</h2><p>{LONG}</p></section>"
    page = f"<body><{around}><p>{LONG}</p>{section}<div class='{name}'>{LINKS}</div></{around}></body>"
    assert main_text(page).split("\n") == [LONG.strip(), "Heading", LONG.strip()]


def test_given_pages_lose_only_text_outside_the_article(data_dir, spark):
    """Most pages give the same text where no element has a name."""
    pages = [r.html or "" for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("html").collect()]
    nameless = [re.sub(r""" (class|id|role)=("[^"]*"|'[^']*'|[^\s>]+)""", "", html) for html in pages]
    same = sum(main_text(a) == main_text(b) for a, b in zip(pages, nameless))
    assert same >= 0.9 * len(pages)
    assert sum("\n".join(b.text for b in text_blocks(n)) == main_text(p) for p, n in zip(pages, nameless)) < 0.1 * len(pages)


@pytest.mark.parametrize("html", PAGES)
def test_main_text(html):
    assert main_text(html) == PAGES[html]


def test_pages_keep_their_other_columns(spark):
    rows = [(i, h, "old") for i, h in enumerate([*PAGES, "<p>" + "word " * 200_000])]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r.text for r in got[:-1]] == list(PAGES.values()) and len(got[-1].text) == 999_999
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0
