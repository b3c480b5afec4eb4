"""Tests for HTML main-text extraction. All pages and hosts are synthetic."""

import html
import re
from itertools import combinations, product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strataline.llm import corpus
from strataline.llm.dom import parse_page
from strataline.llm.html_extraction import extract_main_text, induce_wrappers
from strataline.llm.jobs import page_texts
from strataline.llm.slots import Template, extract_main_blocks
from strataline.llm.wrappers import (
    MAX_WRAPPER_CHILDREN,
    Wrapper,
    match_trees,
    merge_wrappers,
)
from strataline.sources.tables import create_small_df
from tests.llm.corpora import generate_text, tally

SCHEMA = "page_id long, url string, html string"


def story(page_id: int) -> list[str]:
    return [
        f"Title {page_id}",
        *(generate_text(10 * page_id + block, 25) for block in range(1 + page_id % 4)),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page in which no tag or class name identifies the article."""
    title, *paragraphs = story(page_id)
    optional_notice = "<div class=z>Closed on Sunday</div>" * (page_id % 3 == 0)
    return (
        f"<div class=a><h1>The Daily Example</h1></div>{optional_notice}<div class=b><div class=c><h1>{title}</h1>"
        f"<div class=d>Print this page</div><p>{'<p>'.join(paragraphs)}</p><div class=e>{generate_text(-1, 200)}</div></div>"
        f"<div class=f>{generate_text(1000 + page_id, 6)}</div></div><div class=g>All rights reserved</div>"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a &amp; b&#33; &lt;i&gt;<p> c\n\t<b>d</b>e <br>f",
            ["a & b! <i>", "c de f"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        (
            "<header>s</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            "<div class=cookie-notice>n</div><p>a<span class=ad>b</span></p><div id=comments><p>c</div>",
            ["a"],
        ),
        (
            "<p>x</p><article><header><h1>t</h1></header><p><b>a<br><p>b<ul><li>c<li>d</article>y",
            list("tabcd"),
        ),
        (
            "<form><div class=has-sidebar><main><p>a</main><div class=sidebar>s</div></div></form>",
            ["a"],
        ),
        (
            "<h1>t</h1><div>a longer first part</div><div>b</div><p hidden>c",
            ["t", "a longer first part", "b"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("a&#" + "9" * 5_000 + ";<![odd]>b", ["a�b"]),
    ],
    ids=range(9),
)
def test_extraction_without_wrapper_uses_markup(page, blocks):
    assert extract_main_blocks(parse_page(page), Template()) == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & # ; a p div td tr li h1 script <p> <div> <td> </div>".split()
        )
    )
)
def test_extraction_handles_malformed_markup(fragments):
    page = "".join(fragments)
    wrapper = merge_wrappers(
        Wrapper.of_page(parse_page(page)), Wrapper.of_page(parse_page(page[::-1]))
    )
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks(parse_page(page), Template(wrapper))
    )


def tree(label, *children):
    return Wrapper(
        label,
        1,
        0,
        0,
        {},
        [tree(child) if isinstance(child, str) else child for child in children],
    )


def largest_matching(left, right):
    """Return the maximum matching size by brute force over equal-length subsequences of the two nodes' children."""
    alignments_by_length = (
        product(combinations(left.children, n), combinations(right.children, n))
        for n in range(5)
    )
    sizes = (
        sum(map(largest_matching, *alignment))
        for alignments in alignments_by_length
        for alignment in alignments
    )
    return 1 + max(sizes) if left.label == right.label else 0


FOREST_STRATEGY = st.recursive(
    st.just([]),
    lambda forests: st.lists(
        st.builds(
            lambda label, children: tree(label, *children),
            st.sampled_from("ab"),
            forests,
        ),
        max_size=4,
    ),
)


@settings(deadline=None, database=None)
@given(FOREST_STRATEGY, FOREST_STRATEGY)
def test_tree_matching_equals_brute_force(left, right):
    def validate_and_count(left_node, right_node, pairs):
        assert left_node.label == right_node.label and all(
            a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:])
        )
        return 1 + sum(
            validate_and_count(
                left_node.children[a], right_node.children[b], child_pairs
            )
            for a, b, child_pairs in pairs
        )

    size, pairs = match_trees(left := tree("r", *left), right := tree("r", *right))
    assert (
        size == validate_and_count(left, right, pairs) == largest_matching(left, right)
    )


def test_tree_matching_preserves_order_and_parents():
    left = tree("r", "c", tree("a", "x", "y"), "b")
    right = tree("r", "a", tree("a", "y", "x", "y"), tree("c", "b"), "b")
    assert match_trees(left, right) == (
        5,
        [(1, 1, [(0, 1, []), (1, 2, [])]), (2, 3, [])],
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><p>{}</article><article><p>{}</article>",
        "<div class=top><h1>{}</h1><p>{}</div><div class=rest><p>{}</div>",
        "<main><article><h1>{}</h1><p>{}</article></main><div class=x>Read on.</div><section><p>{}</section>",
    ],
    ids=["articles", "divs", "cousins"],
)
@pytest.mark.parametrize("n_words, ending", [(70, ""), (3, ".")])
def test_extracts_full_article_split_across_two_containers(layout, n_words, ending):
    articles = [
        [f"Title {n}", generate_text(n, 120), generate_text(100 + n, n_words) + ending]
        for n in range(2)
    ]
    pages = [
        f"{layout.format(*blocks)}<div class=y><a>{generate_text(n, 30)}.</a></div>"
        for n, blocks in enumerate(articles)
    ]
    wrapper = merge_wrappers(*(Wrapper.of_page(parse_page(page)) for page in pages))
    assert [
        extract_main_blocks(parse_page(page), Template(wrapper)) for page in pages
    ] == articles


def test_extracts_all_text_when_page_exceeds_wrapper_child_limit():
    page = "<article>" + "".join(f"<div>{i}</div>" for i in range(500))
    wrapper = Wrapper.of_page(parse_page(page)).prune()
    assert len(wrapper.children[0].children) == MAX_WRAPPER_CHILDREN
    assert extract_main_blocks(parse_page(page), Template(wrapper)) == list(
        map(str, range(500))
    )


@pytest.mark.parametrize("lane_trees, broadcast_bytes", [(64, 2**20), (3, 0)])
def test_removes_boilerplate_repeated_within_host(
    spark, monkeypatch, lane_trees, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (
            n,
            f"https://{'Daily' if n % 2 else 'daily'}.example/{n}",
            make_non_semantic_page(n),
            story(n),
        )
        for n in range(14)
    ]
    cases += [cases[1]] * 30
    near_duplicate_html = "<article><h1>Same</h1><p>Copied<p>{}</article>"
    cases += [
        (
            20 + n,
            "//copies.example",
            near_duplicate_html.format(n),
            ["Same", "Copied", str(n)],
        )
        for n in range(5)
    ]
    cases += [
        (None, None, "<p>No host", ["No host"]),
        (30, "http://daily.example", None, []),
        (31, "?", "", []),
    ]
    cases += [
        (
            32,
            "http://long.example",
            f"<p>{generate_text(0, 50_000)}",
            [generate_text(0, 50_000)],
        )
    ]
    pages = create_small_df(spark, [case[:3] for case in cases], SCHEMA)
    pages = pages.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")
    extracted = extract_main_text(pages, induce_wrappers(pages, lane_trees))
    assert tally(extracted) == tally(
        [(page_id, url, "\n\n".join(blocks)) for page_id, url, _, blocks in cases]
    )


def test_removes_boilerplate_beyond_wrapper_size_limits(spark):
    def make_case(host, page_id, n_sections, width):
        sections = [
            [f"Part {page_id} {section} {part}" for part in range(width)]
            for section in range(n_sections)
        ]
        body = "</section><section>".join(
            "".join(f"<div>{part}</div>" for part in parts) for parts in sections
        )
        page = f"<h1>Title {page_id}</h1><section>{body}<div>Printed on recycled paper.</div></section>"
        return (
            page_id,
            f"//{host}.example",
            page,
            "\n\n".join(sum(sections, [f"Title {page_id}"])),
        )

    cases = [make_case("wide", n, 1, 70) for n in range(5)] + [
        make_case("large", n, 30, 40) for n in range(3)
    ]
    cases += [make_case("uneven", n, 1, 50 + 10 * n) for n in range(5)]
    pages = create_small_df(spark, [case[:3] for case in cases], SCHEMA)
    extracted = extract_main_text(pages, induce_wrappers(pages, 3))
    assert tally(extracted) == tally(
        [(page_id, url, text) for page_id, url, _, text in cases]
    )


def test_empty_input_returns_no_rows(spark):
    pages = create_small_df(spark, [], SCHEMA)
    assert extract_main_text(pages, induce_wrappers(pages)).isEmpty()


def make_paragraphs(seed: int, count: int) -> list[str]:
    return [generate_text(100 * seed + block, 30) + "." for block in range(count)]


def wrap_in_tags(blocks: list[str], tag: str = "p") -> str:
    return "".join(f"<{tag}>{block}</{tag}>" for block in blocks)


def make_pages_by_host(n: int) -> dict[str, tuple[str, list[str]]]:
    """Map each host to the HTML of its page `n` and the expected article blocks."""
    title = f"Title {n}"
    body = make_paragraphs(n, 2 + n % 3)
    items = [f"{n} eggs", generate_text(n, 2)]
    article_html = f"<h1>{title}</h1>{wrap_in_tags(body)}"
    blocks = [title, *body]
    extra_texts = make_paragraphs(-n - 1, 2 + n % 5 * 3)
    comments = "".join(
        f"<div class=k><div class=w>{generate_text(len(text), 1)}</div><p>{text}</div>"
        for text in extra_texts
    )
    teaser = f"<div class=t><h3><a>{generate_text(n + 50, 5)}</a></h3><p>{extra_texts[0]}</div>"
    menu = f"<ul class=m>{wrap_in_tags([f'<a>{generate_text(n + item, 1)}</a>' for item in range(5)], 'li')}</ul>"
    replies = "".join(
        f"<li class=k><b>{generate_text(7 * n + i, 2)}</b><p>{text}"
        for i, text in enumerate(extra_texts[: n % 3])
    )
    return {
        "apart": (
            f"{menu}<h1>{title}</h1><div class=b>{wrap_in_tags(body)}</div>{comments}<div>By {n}</div>",
            blocks,
        ),
        "replies": (
            f"<div class=s>{article_html}</div><ol class=u>{replies}</ol>",
            blocks,
        ),
        "byline": (
            f"<article><h1>{title}</h1><p>{n}</article><div>{wrap_in_tags(body)}</div>",
            [title, str(n), *body],
        ),
        "table": (
            f"<div class=s>{article_html}</div><table><tr><th>Take<td>{items[0]}</table>",
            [*blocks, items[0]],
        ),
        "break": (
            f"<div class=s>{article_html}</div><div class=q>Advertisement</div><div>{extra_texts[0]}",
            [*blocks, extra_texts[0]],
        ),
        "form": (
            f"<form>{menu}<div>{wrap_in_tags(body)}</div><div class=footer>{extra_texts[0]}</div></form>",
            body,
        ),
        "blank": (
            f"{menu}<article></article><div class=sidebar>{extra_texts[0]}</div>",
            [],
        ),
        "state": (
            f"<div class='content has-sidebar'><h2>{title}</h2>{wrap_in_tags(body)}</div>",
            blocks,
        ),
        "category": (
            f"<div class='post category-social'>{article_html}</div><div class=sidebar>{extra_texts[0]}</div>",
            blocks,
        ),
        "sharing": (
            f"<article><h1>{title}</h1><div class='entry-content share-enabled'>{wrap_in_tags(body)}",
            blocks,
        ),
        "misnamed": (
            f"<div class=social>{wrap_in_tags(body)}</div><div id=comments>{wrap_in_tags(extra_texts)}</div>",
            body,
        ),
        "mixed": (
            f"<h1>{title}</h1><div class='story sidebar-left'>{wrap_in_tags(body)}</div><p>{n}",
            [*blocks, str(n)],
        ),
        "seldom": (
            f"<article>{article_html}<div class='box{' related' * (n == 3)}'>{n}</div></article>",
            [*blocks, str(n)],
        ),
        "headed": (
            f"<header><h1>Site</h1></header><div><header><h1>{title}</h1></header>{wrap_in_tags(body)}",
            blocks,
        ),
        "declared": (
            f"<article>{article_html}</article><div class=c>{wrap_in_tags(extra_texts)}</div><div>{extra_texts[0]}</div>",
            blocks,
        ),
        "records": (
            f"<div class=s>{article_html}</div><div class=c>{comments}</div>{teaser}",
            blocks,
        ),
        "optional": (
            f"<div class=s>{article_html}</div>"
            + f"<div class=c>{wrap_in_tags(extra_texts, 'div')}</div>" * (n % 2),
            blocks,
        ),
        "refrain": (
            f"<article>{article_html}<p>Please do not feed the editors.</article>",
            blocks,
        ),
        "aside": (
            f"<div><h1>{title}</h1><p>{body[0]}<p>Story continues below.{wrap_in_tags(body[1:])}</div>",
            blocks,
        ),
        "recipe": (
            f"<div class=top>{article_html}</div><div class=rest><ul>{wrap_in_tags(items, 'li')}</ul>",
            blocks + items,
        ),
        "tie": (
            f"<div class=l><p>{body[0]}</div><div class=r><p>{body[0][::-1]}</div>",
            [body[0], body[0][::-1]],
        ),
        "steps": (
            f"<div class=s>{article_html}</div><div class=c>{wrap_in_tags([f'<h3>{n}</h3><p>{text}' for text in extra_texts], 'div')}",
            blocks + [block for text in extra_texts for block in (str(n), text)],
        ),
    }


def test_wrapper_separates_article_from_boilerplate_across_layouts(spark):
    cases = {
        (host, n): case
        for n in range(20)
        for host, case in make_pages_by_host(n).items()
    }
    blocks = ["One story", *make_paragraphs(0, 3)]
    for n in range(2):
        recrawled_html = f"<div class=s><h1>{blocks[0]}</h1>{wrap_in_tags(blocks[1:])}</div><div class=v>Views {n}</div>"
        cases["recrawled", n] = recrawled_html, blocks
    for n in range(9):
        cases["retitled", n] = (
            f"<div><h1>Edition {n}</h1>{wrap_in_tags(blocks)}</div>",
            [f"Edition {n}", *blocks],
        )
    pages = create_small_df(
        spark,
        [(n, f"//{host}", page) for (host, n), (page, _) in cases.items()],
        SCHEMA,
    )
    extracted = extract_main_text(pages, induce_wrappers(pages, 8)).collect()
    assert len(extracted) == len(cases)
    assert not {
        url for n, url, text in extracted if text != "\n\n".join(cases[url[2:], n][1])
    }


def test_multi_megabyte_page_is_not_truncated():
    blocks = make_paragraphs(0, 30_000)
    assert (
        extract_main_blocks(
            parse_page(f"<nav>Home</nav><div>{wrap_in_tags(blocks)}</div>"), Template()
        )
        == blocks
    )


def article(page):
    blocks = re.split(
        "</?(?:p|h1)>",
        re.sub("<br?>", " ", re.search("(?s)<article>(.*)</article>", page)[1]),
    )
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_job_extracts_article_from_each_page(spark, small_dir):
    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], (text := article(page["html"])), len(text))
        for page in pages
    ]
    assert tally(page_texts(spark, small_dir)) == tally(expected)


def test_job_extracts_articles_using_wrappers_without_semantic_markup(
    spark, small_dir, tmp_path
):
    pages = pd.read_parquet(Path(small_dir).with_name("sf0.1") / "pages.parquet")
    expected = list(zip(pages.page_id, map(article, pages.html)))
    for i, tag in enumerate(["nav", "article", "footer"]):
        pages.html = pages.html.str.replace(
            f"<{tag}>", f"<div class={'x' * i}y>"
        ).str.replace(f"/{tag}>", "/div>")
    pages.html = pages.html.str.replace('class="ad"', "class=z")
    pages.to_parquet(tmp_path / "pages.parquet")
    assert tally(page_texts(spark, str(tmp_path)).select("page_id", "text")) == tally(
        expected
    )
    texts_without_wrapper = (
        "\n\n".join(extract_main_blocks(parse_page(page), Template()))
        for page in pages.html
    )
    assert not any(
        text == expected_text
        for text, (_, expected_text) in zip(texts_without_wrapper, expected)
    )
