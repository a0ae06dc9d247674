"""Labelled web pages that the main-text model learns from.

The pages are written by a rule: layouts of common site templates, filled with invented
words, each block with its label. What makes a page learnable is its markup, so the words
only have to have natural lengths.
"""

from __future__ import annotations

import random

#: Class and id names of parts that aren't the article, by the tag that usually carries them.
CHROME = {
    "nav": ("", "menu", "navbar", "main-nav", "breadcrumb", "pagination", "toc"),
    "header": ("", "site-header", "masthead", "top-bar", "page-header"),
    "footer": ("", "site-footer", "colophon", "copyright", "bottom"),
    "aside": ("", "sidebar", "related", "widget", "promo"),
    "form": ("", "search", "newsletter", "login", "subscribe", "comment-form"),
    "div": ("ad", "ads", "advert", "advertisement", "sponsor", "banner", "promo", "sidebar", "side", "widget", "menu", "navigation",
            "nav", "breadcrumbs", "header", "footer", "cookie-notice", "cookie-consent", "notice", "alert", "gdpr", "popup", "modal",
            "newsletter", "subscribe", "signup", "login", "search", "share", "social", "related", "recommended", "more-stories",
            "tags", "meta", "byline", "author-box", "comments", "comment-list", "comment", "respond", "disqus", "reviews", "legal"),
    "section": ("comments", "related", "newsletter", "ads", "notice", "recommended"),
    "ul": ("menu", "nav", "links", "tags", "share", "comment-list"),
}
#: Tags and names of elements that hold the article.
ARTICLE = (("article", ""), ("article", "post"), ("article", "entry"), ("main", ""), ("main", "content"), ("div", "content"),
           ("div", "article-body"), ("div", "post-content"), ("div", "entry-content"), ("div", "story"), ("div", "main"),
           ("div", "text"), ("section", "article"), ("section", "content"))
SYLLABLES = "ba co di fe gu la me ni po ra se ti vo wa zu an el in or us".split()


def labelled_pages(n: int = 360, seed: int = 7) -> list[tuple[str, list[int]]]:
    """``n`` pages, each with a label for every block: 1 for the article, 0 for the rest."""
    rng = random.Random(seed)
    return [_page(rng) for _ in range(n)]


def _sentence(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _chrome(rng: random.Random) -> tuple[str, list[int]]:
    """A part around the article: links, a few words or whole sentences."""
    tag = rng.choice(list(CHROME) + ["div"] * 6)
    name = rng.choice(CHROME[tag])
    attribute = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
    kind, count = rng.random(), rng.randint(1, 6)
    if tag == "ul" or tag == "nav" or kind < 0.3:
        items = "".join(f'<li><a href="/x">{_sentence(rng, 1, 3)}</a></li>' for _ in range(count))
        return f"<{tag}{attribute}>{items if tag == 'ul' else f'<ul>{items}</ul>'}</{tag}>", [0] * count
    if kind < 0.6:
        mark = "&copy; " if "foot" in tag + name or "copy" in name else ""
        return f"<{tag}{attribute}>{mark}{_sentence(rng, 2, 25)}.</{tag}>", [0]
    # Readers' comments and notices look like prose.
    body = "".join(f"<p>{_sentence(rng, 3, 40)}.</p>" for _ in range(count))
    return f"<{tag}{attribute}>{body}</{tag}>", [0] * count


def _prose(rng: random.Random) -> tuple[str, list[int]]:
    kind = rng.random()
    if kind < 0.75:
        text = _sentence(rng, 1, 70)
        if rng.random() < 0.2:
            text += f' <a href="/y">{_sentence(rng, 1, 3)}</a> {_sentence(rng, 2, 9)}'
        return f"<p>{text}.</p>", [1]
    if kind < 0.83:
        return f"<p><b>{_sentence(rng, 1, 20)}.<br>", [1]  # left open
    if kind < 0.91:
        return f"<h{rng.randint(2, 4)}>{_sentence(rng, 1, 9)}</h2>".replace("</h2>", "</h3>"), [1]
    if kind < 0.96:
        count = rng.randint(1, 4)
        return f"<ul>{''.join(f'<li>{_sentence(rng, 2, 15)}</li>' for _ in range(count))}</ul>", [1] * count
    return f"<blockquote>{_sentence(rng, 5, 30)}.</blockquote>", [1]


def _page(rng: random.Random) -> tuple[str, list[int]]:
    parts = [_chrome(rng) for _ in range(rng.randint(0, 4))]
    if rng.random() < 0.96:
        tag, name = rng.choice(ARTICLE + (("article", ""),) * 6)
        parts.append((f'<{tag} class="{name}">' if name else f"<{tag}>", []))
        if rng.random() < 0.8:
            parts.append((f"<h1>{_sentence(rng, 1, 12)}</h1>", [1]))
        for _ in range(rng.choice((0, 1, 2, 4, 8, 14))):
            parts.append(_chrome(rng) if rng.random() < 0.06 else _prose(rng))
        parts.append((f"</{tag}>", []))
    parts += [_chrome(rng) for _ in range(rng.randint(0, 4))]
    labels = [label for _, own in parts for label in own]
    if not labels:
        return _page(rng)
    return f"<html><head><title>{_sentence(rng, 2, 8)}</title></head><body>{''.join(p for p, _ in parts)}</body></html>", labels
