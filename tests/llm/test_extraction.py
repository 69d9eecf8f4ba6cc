"""Tests that tag-path ratio extraction keeps the full article and removes boilerplate. All pages are synthetic."""

import codecs
import html
import random
import re
import time
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderpulse.llm import jobs
from orderpulse.llm.extraction.main_text import (
    extract_main_text,
    build_tag_paths,
    with_main_text,
)
from orderpulse.llm.extraction.outline import parse_outline
from orderpulse.llm.rows import read_corpus_table
from tests.comparing import collect_sorted
from tests.llm.corpus import generate_text, table, add_conflicting_columns

BLOCKS = [
    "Title",
    generate_text(1, 80),
    "Part two",
    "Short",
    "one",
    "two",
    "cell",
    "7",
    generate_text(2, 20),
    generate_text(3, 60),
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}<h2>{}</h2><p class=note>{}</p><ul><li>{}<li>{}</ul><table><tr><td>{}<td>{}</table>"
    "<blockquote><p>{}</blockquote><p>{}</p>"
).format(*BLOCKS)
MINOR_STORY = ARTICLE_HTML.replace("h1>", "h2>")
SITE = "<header><h1>Site</h1></header>"
MENU_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(60)
)
ASIDE_HTML = f"<h3>More</h3><p>{generate_text(4, 20)}</p>"
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 30)}</p></div>" for n in range(10, 30)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{generate_text(9, 900)}</p></article></section></main><aside>{ASIDE_HTML}</aside>
        <form><label>Name</label><textarea>{generate_text(8)}</textarea></form><footer>{generate_text(5)}</footer>""",
    "named boxes": f"""<div class="cookieNotice">{generate_text(6, 300)}</div><div class="page has-sidebar">
        <div class="story">{ARTICLE_HTML}<div class="ad-slot">{generate_text(7)}</div></div><div id="sidebar">{ASIDE_HTML}</div></div>""",
    "meaningless names": f"""<div class="a"><ul>{MENU_HTML}</ul></div><div class="b">{generate_text(6, 20)}</div>
        <div class="c">{ARTICLE_HTML}</div><div class="d">{ASIDE_HTML}</div><div class="e">{COMMENTS_HTML}</div><p>{generate_text(5, 10)}</p>""",
    "no names": f"<div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>{ASIDE_HTML}</div><div>{COMMENTS_HTML}</div><div>© Site</div>",
    "layout table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<td>{ASIDE_HTML}<tr><td>{generate_text(5, 10)}</table>",
    "form around the page": f'<form><div class="sidebar-layout"><div>{ARTICLE_HTML}</div><aside>{ASIDE_HTML}</aside></div></form>',
    "remarks beside the article": f"<main><article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section></main>",
    "open for comments": f'{SITE}<article class="post comments-open">{MINOR_STORY}</article>',
    "wrapper named for its sidebar": f"""{SITE}<div class="content-sidebar-wrap"><article>{MINOR_STORY}</article>
        <div class="sidebar">{ASIDE_HTML}</div></div>""",
    "teasers that are articles": f"""<div class="story">{ARTICLE_HTML}</div>
        <div class="more">{f"<article><h2>Next</h2><p>{generate_text(4, 20)}</p></article>" * 4}</div>""",
    "site name in a plain box": f"<div><h1>Site</h1></div><article>{MINOR_STORY}</article>",
    "header in a plain box": "{}<div><header>{}</h1></header>{}</div>".format(
        SITE, *ARTICLE_HTML.split("</h1>")
    ),
    "page builder": "<main>{}</h1><div class=elementor-widget-container>{}</div></main>".format(
        *ARTICLE_HTML.split("</h1>")
    ),
    "topics that sound like furniture": "<article>{}</section></article>".format(
        ARTICLE_HTML.replace(
            "<h2>", '<section id="legal-status"><h2 id="side-effects">'
        ).replace("<blockquote>", '</section><section id="related"><blockquote>')
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style><script>a = '</p><p>x'</script><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "layout", [layout for layout in LAYOUTS if layout != "named boxes"]
)
def test_extracts_article_with_obfuscated_classes_and_ids(layout):
    page = re.sub(
        r'(?<=class=|.. id=)("[^"]*"|[\w-]+)',
        lambda match: codecs.encode(match[0], "rot13"),
        LAYOUTS[layout],
    )
    assert extract_main_text(page).split("\n") == BLOCKS


def test_class_names_alone_do_not_exclude_content():
    assert generate_text(7) in extract_main_text(LAYOUTS["named boxes"], threshold=0)
    assert (
        extract_main_text(f'<div class="sidebar">{ARTICLE_HTML}</div>').split("\n")
        == BLOCKS
    )


@pytest.mark.parametrize("box", ["div", "article"])
def test_prefers_short_article_over_long_comment(box):
    page = f"<{box}><h1>Title</h1><p>{generate_text(1, 10)}</p></{box}><div><b>reader</b><p>{generate_text(2, 2000)}</p></div>"
    assert extract_main_text(page) == f"Title\n{generate_text(1, 10)}"


@pytest.mark.parametrize("box", ["div", "main"])
def test_keeps_lead_in_separate_container_and_drops_byline(box):
    lead = generate_text(1, 25)
    body = [generate_text(seed, 80) for seed in range(2, 12)]
    page = f"""<ul>{MENU_HTML}</ul><{box}><h1>Title</h1><div class=a><p>By our reporter in the harbour, on Monday</p></div>
        <div class=b><p>{lead}</p></div><div class=c><p>{"<p>".join(body)}</div><div class=d>{ASIDE_HTML}</div></{box}>"""
    assert extract_main_text(page).split("\n") == ["Title", lead, *body]


@pytest.mark.parametrize(
    "ending",
    [ASIDE_HTML, f"<b>reader</b><p>{generate_text(30, 40)}</p>", COMMENTS_HTML],
    ids=len,
)
def test_keeps_article_text_after_an_advert(ending):
    body = [generate_text(seed, 80) for seed in range(10)]
    continuation = [generate_text(20, 30), "Last words", generate_text(21, 10)]
    page = f"""<div><h1>Title</h1><div class=a><p>{"<p>".join(body)}</div><div class=ad>{generate_text(7, 20)}</div>
        <div class=b>{"<p>{}<h2>{}</h2><p>{}".format(*continuation)}</div><div class=promo></div><div class=c>{ending}</div>"""
    assert extract_main_text(page).split("\n") == ["Title", *body, *continuation]


def test_excludes_large_labelled_comments_section_inside_short_article():
    comments = "".join(f"<p>{generate_text(seed, 80)}" for seed in range(40))
    page = f"<article><h1>Title</h1><p>{generate_text(1, 10)}</p><div id=comments><h2>Comments</h2>{comments}</div></article>"
    assert extract_main_text(page) == f"Title\n{generate_text(1, 10)}"


def test_fused_ratios_match_reference():
    rng = random.Random(9)

    def generate_container(depth: int) -> str:
        tag = rng.choice(["section", "blockquote", "figure"])
        num_children = rng.randint(1, 4)
        children = (
            (
                generate_container(depth - 1)
                if depth
                else f"<p>{generate_text(n, rng.randint(1, 40))}</p>"
            )
            for n in range(num_children)
        )
        return f"<{tag}>{''.join(children)}</{tag}>"

    def collect_blocks(element: ElementTree.Element, path: tuple) -> None:
        for child in element:
            if child.tag == "p":
                blocks_by_path["p", *path].append(
                    (element, len(child.text), child.text.count("."))
                )
            collect_blocks(child, (child.tag, *path))

    page = f"<body>{generate_container(3)}{generate_container(3)}</body>"
    blocks_by_path = defaultdict(list)
    collect_blocks(ElementTree.fromstring(page), ("body",))
    expected = {}
    for path, blocks in blocks_by_path.items():
        num_containers = len({container for container, _, _ in blocks})
        text_ratio = (
            sum(length / (length + 100) for _, length, _ in blocks) / num_containers
        )
        expected[path] = (
            text_ratio
            * (
                0.1
                + sum(punct_count / (punct_count + 2) for *_, punct_count in blocks)
                / num_containers
            )
        ) ** 0.5
    paths = [
        path for path in build_tag_paths(*parse_outline(page)).values() if path.length
    ]
    assert {
        tuple(step.tag for step in path.chain()): path.fused for path in paths
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a &amp;amp;\n\tb&nbsp;&#233;&#x41; <b>bo</b>ld <!-- no -->1 < 2",
            "a &amp; b éA bold 1 < 2",
        ),
        ("<p><b>open<br>line<p>next</b> still</p>", "open\nline\nnext still"),
        (
            "<article><header><h1><a href=/>Title</a></h1><p>By me</header><p>Text</article>",
            "Title\nText",
        ),
        (
            "<article><h1>T</h1><section><p>One, two.</p></section><div><div><p>3</div></div>",
            "T\nOne, two.\n3",
        ),
        (
            f"<div><h1>T</h1>{'<div><p>One, two, three.</div>' * 3}</div>end",
            "T" + "\nOne, two, three." * 3,
        ),
        (
            "<p>Seen<span hidden>not</span></p><p style='display: none'>Unseen</p><button>Go</button>",
            "Seen",
        ),
        (
            "<nav>Menu</nav><div class=ad>Buy, buy!</div><article></article><footer>End.</footer>",
            "",
        ),
        (
            '<p>One, <span class="ad">Buy it, now!</span> two.</p><ins class="advert">Sale.</ins>',
            "One, two.",
        ),
        (
            "<div class=content-sidebar-wrap><article><p>Yes.</article></div><div>Copyright, all of it.</div>",
            "Yes.",
        ),
        ("<p>Look.<pre>a <span class=comment># why</span></pre>", "Look.\na # why"),
        ("just text</div></p>", "just text"),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>a<![unknown[ b ]]>c<![ d><?e?></ f><!-->g", "acg"),
        ("<P TITLE='a>b' Class=x class=ad>c<SCRIPT>'</p>'</Script >d<script/>e", "cde"),
        (
            "<p>One<noscript><p>Enable scripts.</p></noscript> <button><div>Go</div></button>two.",
            "One two.",
        ),
        ('<p>Cut off <a href="/som', "Cut off"),
    ],
    ids=lambda value: value[:20],
)
def test_converts_markup_to_text(page, expected):
    assert extract_main_text(page) == expected


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<a b="', "<!--", "<![", "</", "<script>"]
)
def test_unterminated_markup_does_not_stall_extraction(unfinished):
    start_time = time.process_time()
    assert extract_main_text("<p>Kept." + unfinished * 100_000) == "Kept."
    assert time.process_time() - start_time < 5


HTML_FRAGMENTS = """<p> </p> <div> </div> <div/> <td> <tr> </table> <li> <h1> </h2> <a <b> </b> <button> <svg> <script> <title>
    <article> <![ ]]> <!-- --> <? < > = " ' / &# &#xD800; &amp \0 hidden text, words.""".split()


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "])).map("".join))
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(page):
    blocks = extract_main_text(page).encode().splitlines()
    assert all(block and block == block.strip() for block in blocks)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    tied_html = "<div class=a>x</div><div>y</div>"
    rows = [
        (None, "<p>a"),
        (1, None),
        (2, ""),
        (3, "<p>Again." * 30_000),
        (4, tied_html),
        (4, tied_html),
    ]
    pages_df = add_conflicting_columns(
        table(spark, "page_id bigint, html string", rows), "text path"
    )
    expected_texts = ["a", "", "", "\n".join(["Again."] * 30_000), "x\ny", "x\ny"]
    actual = collect_sorted(with_main_text(pages_df), "page_id", "text", "path")
    assert actual == [
        (page_id, text, "clash") for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert collect_sorted(with_main_text(pages_df.limit(0))) == []


def test_job_extracts_article_text_from_sample_pages(spark, large_dir):
    def extract_article(page: str) -> str:
        parts = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = collect_sorted(read_corpus_table(spark, large_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(jobs.page_texts(spark, large_dir)) == expected
