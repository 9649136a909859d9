"""Made-up page layouts with known main text, on which the extractor of main text is trained.

Layouts vary in structure, class names and lengths.  Some have no telling names at all, so that the trees also
learn from density, depth and neighbours.  The words themselves carry no information.
"""

from __future__ import annotations

import random

MAIN = ["article", "content", "post", "entry", "main", "story", "article-body", "post-content", "text", "page-content"]
ASIDE = ["sidebar", "ad", "ads", "advert", "promo", "banner", "cookie", "notice", "related", "share", "social", "widget", "newsletter",
         "subscribe", "comments", "comment", "comment-list", "breadcrumb", "pagination", "login", "popup", "sponsored", "consent", "discussion"]
PLAIN = ["box", "row", "col", "wrap", "inner", "a1", "block", "section", "container"]


def layout(rng: random.Random) -> str:
    """One page; elements of the main text carry the attribute ``data-main``."""
    def words(least: int, most: int) -> str:
        text = " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(least, most)))
        return text + rng.choice([".", ".", ""])

    def name(names: list[str]) -> str:
        got = rng.random()
        return f' class="{rng.choice(names if got < 0.75 else PLAIN)}"' if got < 0.9 else ""

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def aside() -> str:
        kind = rng.randrange(6)
        tag = rng.choice(["div", "div", "aside", "section"])
        if kind == 0:
            return f"<{tag}{name(ASIDE)}>{words(3, 25)}</{tag}>"
        if kind == 1:
            return f"<{tag}{name(ASIDE)}><h3>{words(1, 3)}</h3>{links(rng.randint(2, 9))}</{tag}>"
        if kind == 2:
            return f"<form{name(ASIDE)}><label>{words(1, 4)}</label><input><button>{words(1, 2)}</button></form>"
        if kind == 3:
            return f"<{tag}{name(ASIDE)}><p>{words(4, 30)}</p><p><a>{words(1, 4)}</a></p></{tag}>"
        mark = rng.choice(["comments", "comment-list", "discussion", "responses", "comment"])
        return f'<{tag} class="{mark}"><h3>{words(1, 3)}</h3>' + "".join(
            f'<div class="comment"><b>{words(1, 2)}</b><p>{words(3, 60)}</p></div>' for _ in range(rng.randint(1, 6))) + f"</{tag}>"

    def body() -> str:
        out = [f"<h1 data-main>{words(2, 14)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 1, 2, 4, 8, 15])):
            kind = rng.random()
            if kind < 0.75:
                out.append(f"<p data-main>{rng.choice(['', '', '<b>', '<a>x</a> '])}{words(2, rng.choice([8, 40, 150]))}{rng.choice(['', '<br>'])}</p>")
            elif kind < 0.83:
                out.append(f"<h2 data-main>{words(1, 8)}</h2>")
            elif kind < 0.9:
                out.append("<ul data-main>" + "".join(f"<li data-main>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote data-main><p data-main>{words(5, 50)}</p></blockquote>")
            elif rng.random() < 0.5:
                out.append(aside())
        return "".join(out)

    tag = rng.choice(["article", "article", "article", "main", "div", "section"])
    main = f"<{tag} data-main{name(MAIN) if tag != 'article' or rng.random() < 0.4 else ''}>{body()}</{tag}>"
    parts = [aside() for _ in range(rng.randint(0, 2))] + [main] + [aside() for _ in range(rng.randint(0, 3))]
    inside = "".join(parts)
    for _ in range(rng.randint(0, 2)):
        inside = f"<div{name(PLAIN)}>{inside}</div>"
    head = rng.choice([f"<nav>{links(rng.randint(2, 8))}</nav>", f"<header><h2>{words(1, 4)}</h2>{links(rng.randint(0, 5))}</header>",
                       f'<div class="{rng.choice(["menu", "nav", "topbar", "header", "navbar"])}">{links(rng.randint(2, 8))}</div>', ""])
    foot = rng.choice([f"<footer>&copy; x.example &middot; {words(3, 25)}</footer>", f"<footer><p>{words(2, 20)}</p></footer>",
                       f'<div class="{rng.choice(["footer", "bottom", "copyright"])}">{words(3, 20)}</div>', ""])
    return f"<html><head><title>x</title></head><body>{head}{inside}{foot}</body></html>"
