"""Web pages composed for training: given sentences in many layouts, with the main text marked.

Real pages come without labels.  Here their sentences are laid out anew under the element and class
names that sites commonly use, so every block's label is known.
"""

from __future__ import annotations

import html
import random

#: Starts every block of main text in a composed page.
MARK = "\ue000"

#: Elements with class or id names that commonly hold an article, from the outside in.
_OUTER = ["div page", "div wrapper", "div container", "div row", "div site content", "section section", "div layout main", "div"]
_MAIN = [
    "article", "article", "article", "main", "article post", "div article body", "div content", "div entry content",
    "div post body", "section story", "div main content", "div text", "td content", "div article text", "main content", "div",
]
#: Everything else on a page: elements with class or id names.
_MENUS = ["nav", "nav main nav", "div menu", "ul navbar", "div breadcrumb", "div navigation", "header nav", "div pagination", "div topbar links"]
_TEXTS = {
    "header": ["header", "header site header", "div header", "div masthead", "div site branding", "div page header"],
    "footer": ["footer", "footer", "footer site footer", "div footer", "div copyright", "div page bottom footer"],
    "sidebar": ["aside", "aside sidebar", "div sidebar", "div widget", "aside related", "div related posts", "div rail", "section recommended"],
    "notice": [
        "div cookie notice", "div cookie banner", "div consent", "div gdpr", "div notice", "div alert", "div popup modal",
        "section notice", "div newsletter", "div subscribe", "div disclaimer", "div paywall", "div announcement banner",
    ],
    "advert": [
        "div ad", "div ad", "div ads", "div advert", "div advertisement", "div ad slot", "aside ad", "div sponsored", "div promo",
        "div banner ad", "section promotion", "div adsbygoogle", "div sponsor",
    ],
    "form": ["form", "form search", "form newsletter", "form login", "form comment form", "div form"],
    "share": ["div share", "div social", "ul share buttons", "div tags", "div toolbar"],
    "comments": [
        "section comments", "div comments", "div comments", "ol comment list", "div disqus thread", "section reader comments",
        "div discussion", "div comment", "ul responses", "div user comments", "section feedback",
    ],
}
_INSIDE = ["advert", "advert", "share", "comments", "sidebar", "notice", "form"]


def _element(draw: random.Random, kind: str, content: str) -> str:
    tag, *names = kind.split(" ")
    if not names:
        return f"<{tag}>{content}</{tag}>"
    name = draw.choice(["-", " ", "_"]).join(names)
    return f'<{tag} {draw.choice(["class", "class", "id"])}="{name}">{content}</{tag}>'


def _line(draw: random.Random, sentences: list[str], most: int) -> str:
    return html.escape(" ".join(draw.choices(sentences, k=draw.randint(1, most))), quote=False)


def _menu(draw: random.Random, sentences: list[str]) -> str:
    words = [html.escape(" ".join(draw.choice(sentences).split()[: draw.randint(1, 3)])) for _ in range(draw.randint(2, 9))]
    links = [f'<a href="/{i}">{word}</a>' for i, word in enumerate(words)]
    if draw.random() < 0.7:
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
    return draw.choice([" | ", " ", "<br>"]).join(links)


def _other(draw: random.Random, sentences: list[str], role: str) -> str:
    """A section that is not main text."""
    if role == "menu":
        return _element(draw, draw.choice(_MENUS), _menu(draw, sentences))
    parts = []
    for _ in range(draw.choice([1, 1, 1, 2, 3, 6])):
        line = _line(draw, sentences, 5 if role == "comments" else 3)
        parts.append(draw.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<span>{}</span> "]).format(line))
    if draw.random() < 0.3:
        parts.insert(0, f"<h3>{_line(draw, sentences, 1)}</h3>")
    if role == "form":
        parts.append(f"<label>{_line(draw, sentences, 1)}</label><input name=q><button>{_line(draw, sentences, 1)}</button>")
    if role in ("header", "footer", "sidebar", "share") and draw.random() < 0.5:
        parts.append(_menu(draw, sentences))
    return _element(draw, draw.choice(_TEXTS[role]), "".join(parts))


def _main(draw: random.Random, sentences: list[str]) -> str:
    line = lambda most: MARK + _line(draw, sentences, most)
    title = f"<h1>{line(1)}</h1>" if draw.random() < 0.8 else ""
    parts = [f"<header>{title}</header>" if title and draw.random() < 0.2 else title]
    for _ in range(draw.choice([1, 2, 3, 5, 5, 8, 8, 14, 14, 40])):
        shape = draw.random()
        if shape < 0.75:
            parts.append(f"<p>{line(7)}</p>")
        elif shape < 0.8:
            parts.append(f"<p><b>{line(2)}<br><p>{line(5)}</p>")
        elif shape < 0.85:
            parts.append(f"<h2>{line(1)}</h2>")
        elif shape < 0.9:
            parts.append("<ul>" + "".join(f"<li>{line(2)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
        elif shape < 0.93:
            parts.append(f"<blockquote><p>{line(3)}</p></blockquote>")
        elif shape < 0.95:
            parts.append(f"<table><tr><th>{line(1)}</th><td>{line(1)}</td></tr></table>")
        elif shape < 0.97:
            parts.append(f"<figure><figcaption>{line(1)}</figcaption></figure><pre>{line(2)}</pre>")
        else:
            parts.append(f"<div>{line(4)}</div>")
    for role in draw.choices(_INSIDE, k=draw.choice([0, 0, 0, 1, 2])):
        at = len(parts) if role == "comments" else draw.randint(1, len(parts))
        parts.insert(at, _other(draw, sentences, role))
    return _element(draw, draw.choice(_MAIN), "".join(parts))


def composed_page(sentences: list[str], seed: int) -> str:
    """One page; the same sentences and seed give the same page."""
    draw = random.Random(seed)
    roles = lambda names, most: [_other(draw, sentences, r) for r in draw.choices(names, k=draw.randint(0, most))]
    before = roles(["menu", "menu", "header", "notice", "advert", "sidebar", "form"], 4)
    after = roles(["footer", "footer", "comments", "comments", "sidebar", "advert", "notice", "form", "menu", "share"], 5)
    body = "".join([*before, _main(draw, sentences), *after])
    for _ in range(draw.choice([0, 0, 1, 2])):
        body = _element(draw, draw.choice(_OUTER), body)
    return f"<!DOCTYPE html><html><head><title>{_line(draw, sentences, 1)}</title></head><body>{body}</body></html>"
