"""Labelled web pages to learn main-text extraction from.

The pages are put together from the parts that news sites, blogs and forums
share: semantic elements on some, class names on others.  Text is made up of
random letters, so that a model learns from structure and not from words.
The attribute data-main marks what belongs to the article.
"""

from __future__ import annotations

import random

MAIN_CLASSES = ["article-body", "post-content", "entry-content", "story", "main-text", "content", "article", "post", "text", "body-copy"]
#: Parts of a page that aren't its article: (element, class names, kind of filling).
OTHER_PARTS = [
    ("nav", ["", "menu", "main-nav", "navbar", "breadcrumb"], "links"),
    ("div", ["menu", "navigation", "nav-links", "breadcrumbs", "topbar", "toc", "tags", "pagination", "share-buttons", "social"], "links"),
    ("header", ["", "site-header", "page-header", "masthead", "banner"], "short"),
    ("div", ["header", "site-header", "logo", "top-banner"], "short"),
    ("footer", ["", "site-footer", "page-footer"], "text"),
    ("div", ["footer", "copyright", "legal", "footnotes"], "text"),
    ("aside", ["", "sidebar", "related", "widget"], "mixed"),
    ("div", ["sidebar", "related-posts", "widget", "recommended", "most-read", "teaser", "author-box"], "mixed"),
    ("div", ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"], "text"),
    ("ins", ["adsbygoogle"], "short"),
    ("div", ["cookie-notice", "cookie-banner", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "paywall"], "text"),
    ("form", ["", "search", "login", "signup", "comment-form"], "form"),
    ("section", ["comments", "comment-list", "discussion", "responses"], "comments"),
    ("div", ["comments", "comment-thread", "disqus", "replies", "reader-comments"], "comments"),
]


def _words(pick: random.Random, low: int, high: int) -> str:
    words = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high))]
    return " ".join(words).capitalize() + pick.choice([".", ".", "!", "?", ""])


def _part(pick: random.Random, element: str, names: list[str], filling: str) -> str:
    link = lambda: f'<a href="/{pick.random()}">{_words(pick, 1, 4)}</a>'
    paragraph = lambda high: f"<p>{_words(pick, 3, high)}</p>" if pick.random() < 0.6 else _words(pick, 3, high)
    if filling == "links":
        inner = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(pick.randint(2, 8))) + "</ul>" if pick.random() < 0.7 else " ".join(link() for _ in range(5))
    elif filling == "short":
        inner = f"<h1>{_words(pick, 1, 4)}</h1>" if pick.random() < 0.5 else paragraph(6)
    elif filling == "form":
        inner = f"<label>{_words(pick, 1, 4)}</label><input><button>{_words(pick, 1, 2)}</button>" + paragraph(8)
    elif filling == "comments":
        inner = f"<h3>{_words(pick, 1, 3)}</h3>" + "".join(f'<div class="comment"><b>{_words(pick, 1, 2)}</b><p>{_words(pick, 3, 60)}</p></div>' for _ in range(pick.randint(1, 5)))
    elif filling == "mixed":
        inner = f"<h3>{_words(pick, 1, 4)}</h3>" + "".join(f"<p>{link()} {_words(pick, 3, 25)}</p>" for _ in range(pick.randint(1, 4)))
    else:
        inner = paragraph(30) + (link() if pick.random() < 0.3 else "")
    name = pick.choice(names)
    return f'<{element}{f" {pick.choice(["class", "id"])}={name!r}" if name else ""}>{inner}</{element}>'


def _article(pick: random.Random) -> str:
    blocks = [f"<h1>{_words(pick, 2, 12)}</h1>"] if pick.random() < 0.8 else []
    for _ in range(pick.choice([1, 2, 4, 8, 15])):
        text = _words(pick, 1, pick.choice([5, 20, 120]))
        kind = pick.random()
        if kind < 0.6:
            blocks.append(f"<p>{text}</p>")
        elif kind < 0.7:
            blocks.append(f"<p>{text} <a href='/x'>{_words(pick, 1, 4)}</a> <em>{text[:9]}</em></p>")
        elif kind < 0.75:
            blocks.append(f"<p><b>{text}<br>")
        elif kind < 0.8:
            blocks.append("<ul>" + "".join(f"<li>{_words(pick, 2, 15)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.85:
            blocks.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.9:
            blocks.append(f"<h2>{_words(pick, 1, 6)}</h2>")
        elif kind < 0.95:
            blocks.append(f"<table><tr><td>{text}</td><td>{_words(pick, 1, 3)}</td></tr></table>")
        else:
            blocks.append(f"<div>{text}</div>")
    if pick.random() < 0.3:
        blocks.insert(pick.randint(0, len(blocks)), f"<div data-main=0>{_part(pick, *pick.choice(OTHER_PARTS))}</div>")
    inner = "".join(blocks)
    style = pick.random()
    if style < 0.5:
        return f"<article data-main=1>{inner}</article>"
    if style < 0.6:
        return f"<main><article class='{pick.choice(MAIN_CLASSES)}' data-main=1>{inner}</article></main>"
    if style < 0.7:
        return f"<main data-main=1>{inner}</main>"
    return f"<div class='{pick.choice(MAIN_CLASSES)}' data-main=1>{inner}</div>"


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """`count` pages of different make-up."""
    pick = random.Random(seed)
    pages = []
    for _ in range(count):
        before, after = ([_part(pick, *pick.choice(OTHER_PARTS)) for _ in range(pick.randint(0, 4))] for _ in range(2))
        inner = "".join([*before, _article(pick), *after])
        if pick.random() < 0.3:
            inner = f"<div class='{pick.choice(['page', 'wrapper', 'container', 'layout'])}'>{inner}</div>"
        pages.append(f"<html><head><title>{_words(pick, 2, 9)}</title></head><body>{inner}</body></html>")
    return pages
