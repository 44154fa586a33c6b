"""Labelled web pages to learn main text from.

The fragments below are made up.  Each is labelled as part of the article or as something around it;
pages are put together from them in many layouts, so that the labels of all blocks are known."""

from __future__ import annotations

import random

_WORDS = (
    "river stone light paper market winter garden engine letter window story people water change "
    "number field small early reach carry build under while often result study between morning"
).split()

# Around the article: {t} is a short text, {l} links, {s} sentences.
_AROUND = [
    "<header><a href='/'>{t}</a><p>{t}</p></header>",
    "<div class='site-header banner'><span>{t}</span></div>",
    "<nav><ul>{l}</ul></nav>",
    "<div class='menu navbar'><ul>{l}</ul></div>",
    "<div id='breadcrumb' class='breadcrumbs'>{l}</div>",
    "<div class='ad'>{s}</div>",
    "<div class='ad advert sponsored'><p>{s}</p></div>",
    "<aside class='sidebar'><h3>{t}</h3><ul>{l}</ul><p>{s}</p></aside>",
    "<div class='sidebar widget'><h4>{t}</h4><p>{s}</p></div>",
    "<div class='cookie cookie-banner notice consent' role='dialog'><p>{s}</p><button>{t}</button></div>",
    "<form action='/subscribe' class='newsletter signup'><label>{t}</label><p>{s}</p><button>{t}</button></form>",
    "<form class='search'><label>{t}</label></form>",
    "<div class='share social'>{l}</div>",
    "<section class='related recommended'><h3>{t}</h3><ul>{l}</ul></section>",
    "<section id='comments' class='comments'><h3>{t}</h3><div class='comment'><p>{s}</p></div><div class='comment'><p>{s}</p></div></section>",
    "<ol class='comment-list replies'><li class='comment'><p>{s}</p></li><li class='comment'><p>{s}</p></li></ol>",
    "<footer><p>&copy; {t}</p><p>{s}</p></footer>",
    "<footer>&copy; {t} &middot; {s}</footer>",
    "<div class='footer copyright'>{s}</div>",
]
# Parts of the article.
_INSIDE = [
    "<p>{s}</p>", "<p>{s}</p>", "<p>{s}{s}</p>", "<p><b>{s}<br><p>{s}</p>", "<h2>{t}</h2><p>{s}</p>", "<p>{t}.</p>",
    "<ul><li>{s}</li><li>{t}</li></ul>", "<blockquote><p>{s}</p></blockquote>", "<p>{s} <a href='/x'>{t}</a> {s}</p>",
    "<table><tr><td>{t}</td><td>{t}</td></tr></table>", "<pre>{t}</pre>", "<figure><figcaption>{t}</figcaption></figure>",
    "{s}<br>{s}",
]
_WRAPPERS = [
    "<article>{}</article>", "<article>{}</article>", "<main><article class='post'>{}</article></main>", "<main>{}</main>",
    "<div id='content' class='content'>{}</div>", "<div class='post-body entry-content'>{}</div>",
    "<div class='article-body story text'>{}</div>", "<div>{}</div>",
]


def labelled_pages(count: int = 160, seed: int = 0) -> list[list[tuple[str, int]]]:
    """Pages as lists of (html, label) pieces in order; label 1 is the article's text."""
    rng = random.Random(seed)

    def text(words: int) -> str:
        return " ".join(rng.choice(_WORDS) for _ in range(words)).capitalize()

    def fill(part: str) -> str:
        while "{l}" in part:
            part = part.replace("{l}", "".join(f"<li><a href='/'>{text(rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 6))), 1)
        while "{t}" in part:
            part = part.replace("{t}", text(rng.randint(1, 6)), 1)
        while "{s}" in part:
            part = part.replace("{s}", " ".join(text(rng.randint(4, 18)) + "." for _ in range(rng.randint(1, 6))), 1)
        return part

    pages = []
    for _ in range(count):
        before, after = ([(fill(p), 0) for p in rng.sample(_AROUND, rng.randint(1, 5))] for _ in range(2))
        opening, closing = rng.choice(_WRAPPERS).split("{}")
        inside = [(f"<h1>{text(rng.randint(1, 9))}</h1>", 1)] if rng.random() < 0.8 else []
        inside += [(fill(rng.choice(_INSIDE)), 1) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.4:  # something that is not the article's text stands inside it
            inside.insert(rng.randint(1, len(inside)), (fill(rng.choice(_AROUND[5:])), 0))
        pages.append([*before, (opening, 0), *inside, (closing, 0), *after])
    return pages
