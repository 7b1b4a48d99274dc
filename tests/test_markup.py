"""The pages here are tag soup, made up for the tests."""

import random
import time

from quayside.functions import markup
from quayside.plans import crawl
from tests import brute_force
from tests.support import table, tuples

HTML_FRAGMENTS = [
    *[
        "<li>",
        "</li>",
        "<LI class=x>",
        "<link rel=x>",
        "<ul>",
        "</ul>",
        "<div>",
        "</div>",
        "<br>",
    ],
    *[
        '<div class="a b">',
        "<DIV CLASS='ab'>",
        '<p title="x > y" class = b>',
        "</p>",
        "</a>",
    ],
    *[
        '<a class="go" href="/view/1?a=1&amp;b">',
        "<a href=/view/2 class=go>",
        '<a class="go">',
    ],
    *[
        "<!-- <li> -->",
        '<script>"<li></div>"</script>',
        "<STYLE>li{}</STYLE>",
        "<!DOCTYPE html>",
    ],
    *["word", " \n", "&amp;lt;", "&nbsp;&#8211;"],
]


def random_pages(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


def test_read_text_matches_reference_parser():
    selectors = ["div.b", "p.b"]
    for html in random_pages(2000):
        root = brute_force.tree(html)
        assert markup.read_text(html, selectors) == "\n".join(
            (root.select(selectors) or root).texts()
        )


def test_read_items_matches_reference_parser():
    for html in random_pages(2000):
        items = markup.read_items(html, "li", ["a.go"], {"title": ["div.a"]})
        nodes = brute_force.tree(html).elements("li")
        for item, node in zip(items, nodes, strict=True):
            anchor = node.select(["a.go"])
            title = node.select(["div.a"])
            assert item.get("href") == (anchor and anchor.attributes.get("href", ""))
            assert item.get("title") == (anchor and title and "".join(title.texts()))


def test_spark_item_count_matches_python_parser():
    pages = [
        *random_pages(300),
        "<li",
        "<li><!-- <li>",
        "<li><script><li>",
        "<li " + "a=b " * 50_000 + ">",
    ]
    rows = [
        {"fetch_id": n, "status_code": 200, "html": html}
        for n, html in enumerate(pages)
    ]
    counts_df = crawl.count_items(table("crawl_pages", rows))
    expected = [len(markup.HtmlPage(html).elements["li"]) for html in pages]
    assert tuples(counts_df, "fetch_id", "n_li") == list(enumerate(expected))


def test_read_text_keeps_bare_angle_brackets_and_drops_truncated_tags():
    assert markup.read_text('<p>1 < 2 <3</p>end<a href="x', []) == "1 < 2 <3\nend"
    assert markup.read_text(None, ["div.a"]) == ""


def test_pathological_html_is_parsed_in_linear_time():
    start = time.process_time()
    for fragment in ("<a ", "<li>", "<b></i>", "<!--", "<script>", '<a b="', "<!"):
        markup.read_items(fragment * 100_000, "li", ["a.go"], {})
    assert time.process_time() - start < 20
