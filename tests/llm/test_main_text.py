import os
import re
from html import unescape

import pytest

from abiflow.llm.labelled_pages import labelled_pages
from abiflow.llm.main_text import Page, default_model, extracted, main_texts, page_texts


def test_held_out_pages():
    """Extraction equals the labels on nearly all pages that weren't learned from."""
    pages = labelled_pages(300, seed=9)
    right = 0
    for html, text in zip(pages, extracted(default_model(), pages)):
        page = Page(html)
        right += text == page.joined(page.main)
    assert right >= 270


ARTICLE = "<article><h1>A &amp; B</h1><p>First\n  part,&nbsp;<b>bold</b>.<br>More<p>Second &lt;part&gt;.</article>"


@pytest.mark.parametrize("other", [
    "<nav><a href='/'>Home</a></nav>", "<header><h1>Site</h1></header>", "<footer>&copy; Site. All rights reserved.</footer>",
    "<aside><p>Related story about things.</p></aside>", "<div class='cookie-notice'>We use cookies. Accept them.</div>",
    "<div class='ad'>Buy this now. It is cheap.</div>", "<form><label>Name</label><input><button>Send</button></form>",
    "<script>var t='</p><p>text.';</script>", "<style>p{}</style>", "<!-- <p>hidden.</p> -->",
    "<section class='comments'><h3>Comments</h3><div class='comment'><p>I do not agree with this at all.</p></div></section>",
])
def test_only_the_article_is_kept(other):
    for html in (other + ARTICLE, ARTICLE + other):
        assert extracted(default_model(), [f"<html><body>{html}</body></html>"]) == ["A & B\nFirst part, bold. More\nSecond <part>."]


@pytest.mark.parametrize("start", ["<body>", "", "<p>", "<a name='top'></a>"])
def test_a_head_may_lack_its_end(start):
    head = "<html><head><meta charset='utf-8'><title>Unseen</title><noscript><img src='x'></noscript><script>var t;</script>\n"
    assert extracted(default_model(), [head + start + ARTICLE]) == ["A & B\nFirst part, bold. More\nSecond <part>."]
    assert "".join(text for _, _, text in Page(head + start + "Text").text).strip() == "Text"


def test_attributes_of_real_pages():
    """Pages may use data-main for their own ends, and have many class names."""
    script = "<script data-main='js/main' src='require.js'></script><div data-main></div>"
    assert extracted(default_model(), [script + ARTICLE]) == ["A & B\nFirst part, bold. More\nSecond <part>."]
    assert "sidebar" in Page(f"<div class='{'x ' * 200}sidebar'>").named[1]


def test_odd_pages(spark):
    html = [None, "", "no markup", "<p>un<closed", "<" * 5000, "<div>" * 3000 + "deep", ARTICLE, ARTICLE]
    frame = spark.createDataFrame([(i // 2, None, h, 3) for i, h in enumerate(html)], "page_id long, url string, html string, text int")
    rows = main_texts(frame).collect()
    assert len(rows) == len(html) and all(len(r["text"]) == r["n_chars"] for r in rows)
    assert rows[0]["text"] == rows[1]["text"] == "" and rows[6] == rows[7]
    assert main_texts(frame.limit(0)).collect() == []


def test_tables(spark, sf001):
    """The pages' articles are single elements; their text is all there and nothing else is."""
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    for row in page_texts(spark, sf001).collect():
        article = re.search(r"<article>(.*)</article>", pages[row["page_id"]], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        lines = [" ".join(unescape(re.sub(r"<[^>]+>", " ", b)).split()) for b in blocks]
        assert row["text"].split("\n") == [x for x in lines if x]
