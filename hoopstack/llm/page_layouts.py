"""Made-up page layouts with a known main text, to train the extractor on.

The words mean nothing; what varies is where menus, notices, adverts, forms,
sidebars, comments and the article stand, how they are marked up, and how long
their texts are.
"""

from __future__ import annotations

import random

KEEP, DROP = "data-main", "data-rest"
WRAPPERS = ("", 'id="page"', 'class="wrapper"', 'class="container"', 'id="layout" class="row"')
ARTICLES = (
    ("article", ""), ("article", 'class="post"'), ("main", ""), ("div", 'class="content"'), ("div", 'id="main-content"'),
    ("div", 'class="entry-content"'), ("section", 'class="story"'), ("div", 'class="article-body"'), ("div", 'class="text"'),
)
# Tag, attributes and kind of text of the parts that are no main text.
BEFORE = (
    ("nav", "", "links"), ("header", "", "short"), ("div", 'class="menu"', "links"), ("div", 'id="header"', "short"),
    ("div", 'class="ad"', "long"), ("div", 'class="cookie-notice"', "long"), ("div", 'class="banner"', "short"),
    ("ul", 'class="breadcrumb"', "links"), ("div", 'class="notice"', "long"), ("form", 'class="search"', "short"),
)
AFTER = (
    ("footer", "", "long"), ("footer", "", "links"), ("div", 'id="footer"', "long"), ("aside", "", "long"), ("aside", "", "links"),
    ("div", 'class="sidebar"', "long"), ("section", 'class="comments"', "thread"), ("div", 'id="comments"', "thread"),
    ("div", 'class="related"', "links"), ("form", "", "short"), ("div", 'class="newsletter"', "long"), ("div", 'class="ads"', "long"),
    ("div", 'class="social-share"', "links"), ("div", 'class="promo"', "long"),
)
WITHIN = (
    ("aside", "", "long"), ("div", 'class="ad"', "long"), ("div", 'class="share"', "links"), ("form", 'class="subscribe"', "short"),
    ("div", 'class="related-posts"', "links"), ("div", 'class="advert"', "short"), ("section", 'class="comments"', "thread"),
    ("nav", "", "links"), ("footer", "", "short"), ("div", 'class="notice"', "long"), ("header", 'class="site-header"', "short"),
    ("p", 'class="ad"', "long"), ("p", 'class="advertisement"', "short"), ("p", 'class="sponsored"', "long"),
)


def _words(draw: random.Random, low: int, high: int) -> str:
    count = int(low * (high / low) ** draw.random())
    return " ".join("".join(draw.choice("aeiorstnl") for _ in range(draw.randint(2, 9))) for _ in range(count)) + "."


def _rest(draw: random.Random, part: tuple[str, str, str]) -> str:
    tag, attributes, kind = part
    mark = f'{DROP}="1"'
    if kind == "links":
        items = [f'<li {mark}><a href="/x">{_words(draw, 1, 5)}</a></li>' for _ in range(draw.randint(2, 9))]
        inner = "".join(items) if tag == "ul" else f"<ul {mark}>{''.join(items)}</ul>"
    elif kind == "thread":
        inner = "".join(
            f'<div class="comment" {mark}><p {mark}>{_words(draw, 3, 90)}</p></div>' for _ in range(draw.randint(1, 6))
        )
    elif tag == "p" or draw.random() < 0.5:
        inner = _words(draw, 2, 60 if kind == "long" else 8)
    else:
        inner = "".join(f"<p {mark}>{_words(draw, 2, 60 if kind == 'long' else 8)}</p>" for _ in range(draw.randint(1, 3)))
    return f"<{tag} {attributes} {mark}>{inner}</{tag}>"


def _article(draw: random.Random) -> str:
    tag, attributes = draw.choice(ARTICLES)
    mark = f'{KEEP}="1"'
    parts = [f"<h1 {mark}>{_words(draw, 1, 14)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.choice((1, 1, 2, 3, 5, 8, 14))):
        kind = draw.random()
        if kind < 0.8:
            text = _words(draw, 1, 150)
            linked = f'{text} <a href="/y">{_words(draw, 1, 4)}</a>' if draw.random() < 0.2 else text
            parts.append(f"<p {mark}>{linked}" + ("</p>" if draw.random() < 0.8 else ""))
        elif kind < 0.86:
            parts.append(f"<h2 {mark}>{_words(draw, 1, 8)}</h2>")
        elif kind < 0.92:
            link = '<a href="/z">{}</a>' if draw.random() < 0.5 else "{}"
            items = "".join(f"<li {mark}>{link.format(_words(draw, 1, 25))}</li>" for _ in range(draw.randint(1, 6)))
            parts.append(f"<ul {mark}>{items}</ul>")
        elif kind < 0.96:
            parts.append(f"<blockquote {mark}>{_words(draw, 4, 50)}</blockquote>")
        else:
            parts.append(f"<table {mark}><tr {mark}><td {mark}>{_words(draw, 1, 6)}</td><td {mark}>{_words(draw, 1, 6)}</td></tr></table>")
    for _ in range(draw.choice((0, 0, 0, 1, 2))):
        parts.insert(draw.randint(0, len(parts)), _rest(draw, draw.choice(WITHIN)))
    # Some pages have their article right in the body.
    return "".join(parts) if draw.random() < 0.1 else f"<{tag} {attributes} {mark}>{''.join(parts)}</{tag}>"


def layouts(count: int, seed: int = 3) -> list[str]:
    """``count`` pages whose elements carry ``data-main`` or ``data-rest``."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        parts = [_rest(draw, part) for part in draw.sample(BEFORE, draw.randint(0, 4))]
        parts.append(_article(draw))
        parts += [_rest(draw, part) for part in draw.sample(AFTER, draw.randint(0, 4))]
        body = "".join(parts)
        for _ in range(draw.choice((0, 0, 1, 2))):
            body = f'<div {draw.choice(WRAPPERS)} {KEEP}="1">{body}</div>'
        pages.append(f'<html {KEEP}="1"><body {KEEP}="1">{body}</body></html>')
    return pages
