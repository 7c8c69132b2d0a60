"""Small web pages whose main text is marked, to train the text extraction.

The pages are put together from the usual parts of web sites. The text is
filler: only its length, punctuation and links matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

# Names that sites give to what surrounds an article, as tags or in class and id attributes.
AROUND_TAGS = ("nav", "header", "footer", "aside", "form", "menu", "dialog")
AROUND_NAMES = (
    "ad", "ads", "advert", "advertisement", "adsense", "banner", "sponsor", "sponsored", "promo", "promotion",
    "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "newsletter",
    "subscribe", "subscription", "signup", "paywall", "login", "register", "search", "contact", "form",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "tabs", "toolbar",
    "header", "masthead", "topbar", "logo", "footer", "bottom", "copyright", "legal", "disclaimer", "sitemap",
    "sidebar", "side", "aside", "widget", "related", "recommended", "trending", "popular", "more", "links",
    "share", "sharing", "social", "follow", "tags", "comment", "comments", "commentlist", "reply", "replies",
    "respond", "discussion", "disqus", "reviews", "feedback", "skip", "hidden", "print",
)
MAIN_TAGS = ("article", "main", "section", "div")
MAIN_NAMES = ("content", "article", "post", "entry", "story", "text", "main", "page", "body", "blog", "news", "")
MARK = "data-main"


def _sentence(rng: Random, words: int) -> str:
    text = " ".join("x" * rng.randint(2, 9) for _ in range(words))
    return text.capitalize() + rng.choice((".", ".", ".", "", "!", "?"))


def _block(rng: Random, main: bool) -> str:
    text = _sentence(rng, rng.choice((1, 3, 8, 20, 60)))
    tag = rng.choice(("p", "p", "p", "li", "li", "h2", "h3", "div", "blockquote", "td", "pre") if main else
                     ("p", "p", "li", "div", "h2", "h3", "h4", "span", "td", "blockquote", "label"))
    if not main and rng.random() < 0.5:
        text = " ".join(f"<a href='#'>{_sentence(rng, 2)}</a>" for _ in range(rng.randint(1, 3)))
    elif rng.random() < 0.2:
        text += f" <a href='#'>{_sentence(rng, 2)}</a> " + _sentence(rng, 12)
    if tag == "li":
        return f"<ul><li{' ' + MARK if main else ''}>{text}</li></ul>"
    return f"<{tag}{' ' + MARK if main else ''}>{text}</{tag}>"


def _around(rng: Random, name: str) -> str:
    body = "".join(_block(rng, False) for _ in range(rng.randint(1, 3)))
    if name in AROUND_TAGS and rng.random() < 0.5:
        return f"<{name}>{body}</{name}>"
    kind = rng.choice(("class", "id"))
    tag = rng.choice(("div", "div", "section", "aside", "ul"))
    name = rng.choice((name, name, f"site-{name}", f"{name}-box"))
    return f'<{tag} {kind}="{name}">{body or _sentence(rng, 9)}</{tag}>'


def _wrapped(rng: Random, body: str) -> str:
    """The body as it is, or in an element that is named like what surrounds an article."""
    name = rng.choice(AROUND_NAMES)
    return rng.choice((
        body, body, f"<form id='{name}'>{body}</form>", f"<div class='has-{name}'>{body}</div>",
        f"<div class='page with-{name}'>{body}</div>"))


def labelled_pages(seed: int = 1) -> Iterator[str]:
    """Pages in which every block of main text has the attribute ``data-main``."""
    rng = Random(seed)
    names = [*AROUND_TAGS * 3, *AROUND_NAMES] * 6
    rng.shuffle(names)
    while names:
        some, names = names[:6], names[6:]
        parts = [_around(rng, n) for n in some]
        tag, name = rng.choice(MAIN_TAGS), rng.choice(MAIN_NAMES)
        blocks = [f"<h1 {MARK}>{_sentence(rng, 7)}</h1>", *(_block(rng, True) for _ in range(rng.randint(3, 9)))]
        # Adverts, notices and comments also stand inside of articles.
        blocks.insert(rng.randint(1, len(blocks)), parts.pop())
        blocks.append(parts.pop())
        attribute = f' class="{name}"' if name else ""
        body = _wrapped(rng, (
            f"{parts[0] if parts else ''}{''.join(parts[1:2])}<{tag}{attribute}>{''.join(blocks)}"
            f"</{tag}>{''.join(parts[2:])}"))
        yield f"<html><body>{body}</body></html>"
