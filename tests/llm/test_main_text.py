"""Tests for main text extraction from synthetic HTML, with and without semantic markup."""

import pytest

from duebook.llm.main_text import extract_main_text

PROSE = " ".join(
    ["The river rose in the night, and it was the worst flood of the year."] * 4
)
USER_COMMENT = " ".join(
    ["I think that this is the best of all the things that I have read."] * 4
)
KEYWORDS = " ".join(["cheap flights hotels cars insurance deals"] * 6)
LINKS = '<ul><li><a href="/">Home</a><li><a href="/a?b>c">News</a></ul>'

PAGES = {
    "marked article": (
        f"""<html><head><title>Title</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body class="has-sidebar"><header>Site</header><nav>{LINKS}</nav><!-- <p>hidden -->
        <div>{USER_COMMENT}</div><article><header><h1>Flood</h1></header><p><b>{PROSE}<br><p>Short.
        <div class="ad-slot">{USER_COMMENT}</div><p>{KEYWORDS}<button>Like</button></p>{LINKS}
        <p>End.<section id="comments"><article><p>{USER_COMMENT}</p></article></section></article>
        <aside><p>{USER_COMMENT}</p></aside><form><p>{USER_COMMENT}</form><footer>{USER_COMMENT}</footer>""",
        ["Flood", PROSE, "Short.", KEYWORDS, "End."],
    ),
    "no telling markup": (
        f"""<div>Log in</div>{LINKS}<div><h2>Flood</h2><p>{PROSE}<p>Short.<p>{PROSE}<p>End.</div>
        <div>Back to top</div><div>{KEYWORDS}</div><div>Alone</div>{LINKS}<p>&copy; {USER_COMMENT}""",
        ["Flood", PROSE, "Short.", PROSE, "End."],
    ),
    "set off by its headline": (
        f"""{LINKS}<div><div><div><h1>Flood</h1><p>By a reporter</p></div>
        <div><p>{KEYWORDS}<p>{PROSE}<p>End.</div></div><div><div>{USER_COMMENT}</div></div></div>""",
        ["Flood", "By a reporter", KEYWORDS, PROSE, "End."],
    ),
    "teaser marked as article": (
        f"<div><p>{PROSE}</p></div>{LINKS}<article><p>Read on.</p></article>",
        [PROSE],
    ),
    "lead and body in sibling boxes": (
        f"""<h2>Site</h2><div><h1>Flood</h1><p>{PROSE}</p></div>
        <div><p>{PROSE}<p>Short.<p>{PROSE}</div>{LINKS}<div>{KEYWORDS}</div>""",
        ["Flood", PROSE, PROSE, "Short.", PROSE],
    ),
    "several sections": (
        f"""<section><h1>Flood</h1><p>{PROSE}<p>{PROSE}</section><div class="ad">{USER_COMMENT}</div>
        <section><h2>Night</h2><p>{PROSE}</section><section><h2>Day</h2><p>{PROSE}<p>End.</section>
        <div>Back to top</div>""",
        ["Flood", PROSE, PROSE, "Night", PROSE, "Day", PROSE, "End."],
    ),
    "only the lead marked as article": (
        f"<article><h1>Flood</h1><p>{PROSE}</p></article><div>{PROSE}</div>{LINKS}",
        ["Flood", PROSE, PROSE],
    ),
    "teaser with a headline": (
        f"""<div><h2>Flood</h2><p>{PROSE}<p>{PROSE}</div>
        <article><h1><a href="/next">Drought</a></h1></article>""",
        ["Flood", PROSE, PROSE],
    ),
    "references and white space": (
        "<main><p> a&amp;b &lt;i&gt;&#233;&#x1F600;\n\t c<i>d</i><br>e <br> <br>1 < 2</main>",
        ["a&b <i>é😀 cd e", "1 < 2"],
    ),
    "broken off": (
        f'<article><p>{PROSE}</i></div></p><p>Last<a href="x',
        [PROSE, "Last"],
    ),
    "long and deep": (
        "<div>" * 20_000 + f"<p>{PROSE}" * 2_000 + "<!--" * 20_000,
        [PROSE] * 2_000,
    ),
    "only furniture": (f'{LINKS}<div class="cookie-notice">{USER_COMMENT}</div>', []),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    pages_df = spark.createDataFrame(rows, "name string, html string").coalesce(2)
    return dict(extract_main_text(pages_df).select("name", "text").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == "\n".join(PAGES[name][1])
