import pytest

from auditlake.llm import main_text as mt
from auditlake.llm.markup import Page
from auditlake.llm.sample_pages import KEEP, Layout

PROSE = "The harbour was quiet that morning, and the boats lay still in the grey water."


@pytest.fixture(scope="module")
def model():
    return mt.article_model()


def extract(html, model):
    return mt.main_texts([html], model)[0]


def test_held_out_layouts(model):
    """Pages whose layouts were not trained on come out whole at least 95 times in 100."""
    right = 0
    for seed in range(50_000, 50_200):
        html = Layout(seed).page()
        page, known = Page(html), [KEEP, *(label for _, label in mt._KNOWN.findall(html))]
        expected = "\n".join(text for node, text in page.blocks if known[node] == KEEP)
        right += extract(html, model) == expected
    assert right >= 190


def test_drawings_that_close_themselves_hide_nothing():
    for tag in ("<svg/>", '<svg class="icon" />', '<math id="m"/>', "<svg hidden/>"):
        assert [text for _, text in Page(f"<p>{tag}{PROSE}</p><p>End.</p>").blocks] == [PROSE, "End."]
    assert [text for _, text in Page(f"<p><svg width=10/>label</svg>{PROSE}</p>").blocks] == [PROSE]


def test_article_without_what_stands_around_it(model):
    html = f"""<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="</p>";</script></head>
    <body><nav><ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Fish &amp; chips</h1><p>{PROSE}
    <b>Bold</b>  text<br>goes on &lt;here&gt;<p>{PROSE}</p><!-- <p>gone</p> --><div class="ad">Buy now</div>
    <p>{PROSE}</p></article><aside class="sidebar"><p>Most read</p></aside>
    <section id="comments"><div class="comment"><p>{PROSE}</p></div></section>
    <form><label>Name</label><input></form><footer>&copy; us</footer>"""
    assert extract(html, model).split("\n") == [
        "Fish & chips",
        f"{PROSE} Bold text goes on <here>",
        PROSE,
        PROSE,
    ]


def test_no_kept_node_stands_in_a_dropped_one(model):
    for seed in range(60_000, 60_050):
        page = Page(Layout(seed).page())
        kept = mt.kept_nodes(page, model.score(page.features()))
        assert all(kept[page.parents[node]] for node in range(1, len(kept)) if kept[node])


def test_broken_and_empty_pages(model):
    for html in (None, "", "   ", "<", "<p", "<!--", "<script>x", "</div></p>", "<a href='x", "&amp", "<div>" * 3000):
        assert isinstance(extract(html, model), str)
    assert extract(None, model) == ""
    long = "<article>" + f"<p>{PROSE}</p>" * 5000 + "</article>"
    assert extract(long, model).count("\n") == 4999


def test_column_of_pages(spark, model):
    pages = spark.createDataFrame([(1, f"<article><p>{PROSE}</p></article>"), (2, None)], "page_id long, html string")
    got = dict(map(tuple, pages.select("page_id", mt.main_text(pages["html"])).collect()))
    assert got == {1: PROSE, 2: ""}
    assert pages.limit(0).select(mt.main_text(pages["html"])).count() == 0
