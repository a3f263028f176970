import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewarden.llm import jobs
from edgewarden.llm.extraction import extract_main_text, infer_wrappers, parse_wrapper
from edgewarden.llm.html_terms import page_term
from edgewarden.llm.main_text import extract, infer_wrapper
from edgewarden.llm.wrappers import align
from tests.llm.corpora import make_prose

# Synthetic site layouts that mark content by semantic tags, class names, or structure alone.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{body}<div class="ad-slot">{advert}</div><form>Sign up</form>
        </article><section id="comments">{comments}</section></main><aside><article><p>{advert}
        </article></aside><footer>{advert}</footer>""",
    "classes": """<form><div class="page with-sidebar"><div id="topMenu">{menu}</div><div>
        <h1>{title}</h1><div class="entry entry-{number}">{body}<div>Thanks for reading!</div></div>
        </div><div class="sidebar">{advert}</div>
        <div class="comments">{comments}</div></div></form>""",
    "plain": """<div class=a>{menu}</div><div class=b><p>{notice}</p></div>
        <div class=c>{advert}</div><div class=d><h1>{title}</h1>{body}{menu}</div>
        <div class=e>{comments}</div>""",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{advert}</table>{notice}",
}
TOKENS = ["<p>", "<h2>", "<div>", "</div>", "</h2>", "a", "b", "<br>"]


def make_page(layout, seed):
    lines = [
        make_prose(5 + (seed * i) % 40, 100 * seed + i) for i in range(3 + seed % 5)
    ]
    tags = ["h2", "p", "p"] * 2
    comment = f"<div class=f><b>someone</b><p>{make_prose(25, -seed)}</p></div>"
    source = LAYOUTS[layout].format(
        number=seed,
        title=lines[0],
        body="".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines[1:])),
        menu="<ul>"
        + f'<li><a href="/">{make_prose(2, seed)}</a>' * (2 + seed % 3)
        + "</ul>",
        advert=make_prose(12, seed + 0.5),
        notice=make_prose(200, 0.25),
        comments=comment * (seed % 9),
    )
    return source, "\n".join(lines)


def test_mismatches_become_slots_optionals_and_repetitions():
    first = "<h1>a</h1><p>b</p><div>same</div>"
    second = "<h1>c</h1><h2>d</h2><p>e<p>f<div>same</div>"
    assert str(infer_wrapper([first, second])) == (
        "<page><h1>#slot</>(<h2>#literal</>)?(<p>#slot</>)+<div>#literal</></>"
    )
    assert str(infer_wrapper(["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"])) == (
        "<page>((<dt>#slot</>)?(<dd>#slot</>)?)+</>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout):
    wrapper = infer_wrapper(make_page(layout, seed)[0] for seed in range(8))
    for source, expected in (make_page(layout, seed) for seed in range(40)):
        assert extract(source, wrapper) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate():
    for suffix in ("", "{}"):
        template = (
            f"<nav>{{}}</nav><article><h1>Title</h1><p>Same<p>Text{suffix}</article>"
        )
        sources = [template.format(i, i) for i in range(9)]
        assert (
            extract(sources[0], infer_wrapper(sources))
            == f"Title\nSame\nText{suffix.format(0)}"
        )


@pytest.mark.parametrize(
    "source, expected",
    [
        ("just  text", "just text"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<p>a &amp;lt; &#x41;&eacute; 1 < 2<br>b<i>c</i>\n d",
            "a &lt; Aé 1 < 2\nbc d",
        ),
        (
            '<P title="x>y">a<script>"</p>"</SCRIPT><!-- <p>no -->b</div><button>no</button>',
            "ab",
        ),
        ("<p>a<span hidden>no<span>no</span>no</span>b<!-- open", "ab"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<div>other text</div><article class='post has-comments tag-ads'>a</article>",
            "a",
        ),
    ],
    ids=range(8),
)
def test_handles_malformed_and_edge_case_markup(source, expected):
    assert extract(source, None) == extract(source, infer_wrapper([source])) == expected


@pytest.mark.parametrize("depth", [3, 46, 47, 5000])
@pytest.mark.parametrize(
    "body",
    [
        "<nav><div>no</div>no</nav><p>a<div class=ad><div>no</div>no</div><p>b<footer>no",
        "<p>a<p class=advert>no<p>b<form>no</form><section id=comments><p>no</section>",
        "<p>a<section><aside>no</section><p>b",
        "<form><article><header><h1>a</h1>no</header><nav>no</nav><p>b</article>no</form>",
        "<div class=with-sidebar>" * 200 + "<main><p>a<nav>no</nav><p>b",
    ],
    ids=range(5),
)
def test_boilerplate_is_removed_at_any_depth(depth, body):
    # Synthetic pages, deliberately malformed with unclosed tags.
    source = "<div>" * depth + body
    assert extract(source, None) == extract(source, infer_wrapper([source])) == "a\nb"


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=40), min_size=2))
def test_alignment_preserves_all_text_blocks(token_lists):
    source, *other_sources = map("".join, token_lists)
    unaligned = page_term(source)
    blocks = [
        sorted(block for term in root.walk() for block in term.blocks)
        for root in (unaligned, align(infer_wrapper(other_sources), unaligned))
    ]
    assert blocks[0] == blocks[1]


def test_handles_edge_case_rows_and_multiple_hosts(spark, as_if_large):
    rows = [
        (f"https://{name}.test/{i}", *make_page(name, i))
        for name in LAYOUTS
        for i in range(40)
    ]
    paragraphs = [make_prose(3, i) for i in range(20_000)]
    rows += [
        rows[0],
        (None, *make_page("semantic", 3)),
        ("no address", "", ""),
        ("https://plain.test/gone", None, ""),
        (
            "https://semantic.test/long",
            "<main><article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    pages = spark.createDataFrame(rows, "url STRING, html STRING, wrapper STRING")
    pages = pages.selectExpr("*", "'clash' AS host", "'clash' AS text")
    wrappers = infer_wrappers(pages)
    pages_per_host = dict(wrappers.select("host", "n_pages").collect())
    assert pages_per_host == {
        f"{name}.test": 40 + (name == "semantic") for name in LAYOUTS
    }
    assert "#slot" in str(parse_wrapper(wrappers.first().wrapper))
    extracted = extract_main_text(pages, wrappers).collect()
    assert len(extracted) == len(rows)
    assert all(
        (row.text, row.n_chars) == (row.wrapper, len(row.wrapper)) for row in extracted
    )
    assert (
        extract_main_text(pages.limit(0), infer_wrappers(pages.limit(0))).count() == 0
    )


def test_boilerplate_is_removed_from_rare_layout_on_large_host(spark):
    # Synthetic pages with a second layout, whose boilerplate notice is longer than the articles.
    rare_layout = "<div class=u><p>{}</div><div class=v><p>{}</p><div>Printed on demand</div></div>"
    sources = [make_page("plain", i) for i in range(4200)]
    sources += [
        (rare_layout.format(make_prose(90, 0.75), make_prose(30, i)), make_prose(30, i))
        for i in range(12)
    ]
    rows = [(f"https://large.test/{i}", *source) for i, source in enumerate(sources)]
    pages = spark.createDataFrame(rows, "url STRING, html STRING, expected STRING")
    wrappers = infer_wrappers(pages)
    assert extract_main_text(pages, wrappers).filter("text = expected").count() == len(
        rows
    )
    assert wrappers.first().n_pages == len(rows)
    assert infer_wrappers(pages.repartition(3)).collect() == wrappers.collect()


def test_wrapper_inference_is_robust_to_outlier_pages():
    typical_pages = [make_page("classes", seed) for seed in range(60)]
    source, article = make_page("classes", 60)
    reworded_page = source.replace("Thanks for reading!", "A postscript")
    extra_entry_page = source.replace("</h1>", "</h1><div class=entry></div>")
    wrapper = infer_wrapper(
        [reworded_page, extra_entry_page, *(source for source, _ in typical_pages)]
    )
    assert all(
        extract(source, wrapper) == expected for source, expected in typical_pages
    )
    assert extract(reworded_page, wrapper) == f"{article}\nA postscript"


def test_job_extracts_article_text_from_sample_pages(spark, small_dir):
    pages = jobs.read_corpus_table(spark, small_dir, "pages")
    rows = jobs.page_texts(spark, small_dir).join(pages, "page_id").collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
