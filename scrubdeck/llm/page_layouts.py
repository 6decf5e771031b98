"""Web pages in many layouts, with a label for every block, to train the main-text labeller.

The text comes from real pages, dealt out at random, so that layout and context tell the
article from the rest, not topic or language.  All names below are common in web pages.
"""

from __future__ import annotations

import html
import random

_ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="content">', '<div class="post">', '<div class="entry-content">',
            '<div class="article-body">', '<section class="story">', '<div class="text">', "<div>", '<td class="main">', '<div role="main">',
            '<div id="main"><article class="post">', "<main><article>", '<div class="page"><div class="post-content">']
_MENU = ["<nav>", '<div class="menu">', '<div id="nav">', '<div class="navbar">', '<ul class="nav">', '<div class="breadcrumbs">',
         '<div role="navigation">', "<header><nav>"]
_HEADER = ["<header>", '<div class="header">', '<div id="header">', '<div class="masthead">', '<div class="topbar">', '<div class="site-header">']
_FOOTER = ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="site-footer">', '<div class="copyright">', '<div class="legal">']
_SIDE = ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<div class="side">',
         '<section class="recommended">', '<div class="teaser">', '<aside class="related-posts">']
_ADVERT = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="banner">', '<div class="sponsored">', '<div id="ad">',
           '<div class="promo">', '<div class="advertisement">', '<aside class="ad">', '<section class="ad">']
_NOTICE = ['<div class="cookie-notice">', '<div class="notice">', '<div id="cookie-banner">', '<div class="consent">', '<div class="popup">',
           '<div class="newsletter">', '<div role="dialog">', '<div class="alert">', '<div class="modal">', '<div class="gdpr">']
_COMMENTS = ['<div class="comments">', '<div id="comments">', '<section class="comments">', '<ol class="comment-list">', '<div class="responses">',
             '<section id="comments">', '<div class="discussion">', '<div class="reader-comments">']
_SHARE = ['<div class="share">', '<div class="social">', '<ul class="tags">', '<div class="share-buttons">', '<div class="pagination">']


def _closed(opening: str, inside: str) -> str:
    tags = [t.split()[0].strip("<>") for t in opening.split("<")[1:]]
    return opening + inside + "".join(f"</{t}>" for t in reversed(tags))


class Maker:
    """Makes pages whose articles and surroundings draw their words from the same passages."""

    MARK = "\ue000"  # stands before each article block, and is taken out once the page is cut into blocks

    def __init__(self, passages: list[str], seed: int = 0):
        self.rng, self.passages = random.Random(seed), [p.split() for p in passages]

    def _text(self, low: int, high: int) -> str:
        words, want = [], self.rng.randint(low, high)
        while len(words) < want:
            p = self.rng.choice(self.passages)
            start = self.rng.randrange(len(p))
            words += p[start:start + want - len(words)]
        return html.escape(" ".join(words))

    def _links(self, low: int, high: int) -> str:
        item = self.rng.choice(["<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> ", "<li><a href='/x'>{}</a>", "<p><a href='/x'>{}</a></p>"])
        body = "".join(item.format(self._text(1, 4)) for _ in range(self.rng.randint(low, high)))
        return f"<ul>{body}</ul>" if item.startswith("<li>") and self.rng.random() < 0.8 else body

    def _side(self, kind: list[str]) -> str:
        r = self.rng
        heading = r.choice(["", "", f"<h3>{self._text(1, 4)}</h3>", f"<h2>{self._text(1, 3)}</h2>"])
        if kind is _MENU or kind is _SHARE:
            body = self._links(1, 8)
        elif kind is _COMMENTS:
            row = r.choice(["<li class='comment'><p>{}</p></li>", "<div class='comment'><b>{}</b><p>{}</p></div>", "<p>{}</p>", "<div>{}</div>"])
            body = heading + "".join(row.format(self._text(2, 60), self._text(3, 60)) for _ in range(r.randint(1, 5)))
        elif kind is _FOOTER:
            body = r.choice(["&copy; ", "Copyright ", "", "© 2024 "]) + self._text(2, 20) + r.choice(["", self._links(1, 5)])
        elif kind is _NOTICE and r.random() < 0.5:
            body = f"<p>{self._text(3, 30)}</p><form><label>{self._text(1, 2)}</label><input><button>{self._text(1, 2)}</button></form>"
        else:
            body = heading + r.choice([self._text(2, 40), f"<p>{self._text(3, 40)}</p>", f"<p>{self._text(3, 30)}</p><p>{self._text(3, 30)}</p>", self._links(1, 6)])
        return _closed(r.choice(kind), body)

    def _article(self) -> str:
        r, mark = self.rng, self.MARK
        parts = [r.choice([f"<h1>{mark}{self._text(1, 12)}</h1>", f"<h1>{mark}{self._text(2, 12)}</h1>", f"<header><h1>{mark}{self._text(2, 12)}</h1></header>", ""])]
        for _ in range(r.choice([0, 1, 1, 2, 3, 5, 8, 12])):
            text = f"{mark}{self._text(*r.choice([(1, 3), (4, 30), (30, 120), (30, 120)]))}"
            parts.append(r.choice([f"<p>{text}</p>"] * 7 + [f"<p>{text}", f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<blockquote>{text}</blockquote>", f"<ul><li>{text}</li><li>{mark}{self._text(1, 12)}</li></ul>",
                                   f"<div>{text}</div>", f"<p>{text} <a href='/y'>{self._text(1, 3)}</a> {self._text(1, 9)}</p>", f"<pre>{text}</pre>",
                                   f"<table><tr><td>{text}</td><td>{mark}{self._text(1, 3)}</td></tr></table>", f"<figure><figcaption>{text}</figcaption></figure>"]))
            if r.random() < 0.04:
                parts.append(self._side(r.choice([_ADVERT, _SIDE, _SHARE, _NOTICE])))
        if not any(parts):
            parts.append(f"<p>{mark}{self._text(5, 50)}</p>")
        if r.random() < 0.15:
            parts.append(self._side(r.choice([_COMMENTS, _SHARE, _SIDE])))
        return _closed(r.choice(_ARTICLE[:2] * 3 + _ARTICLE), "".join(parts))

    def page(self) -> str:
        r = self.rng
        before = [k for k, p in ((_NOTICE, .2), (_HEADER, .35), (_MENU, .75), (_ADVERT, .5), (_SIDE, .15)) if r.random() < p]
        after = [k for k, p in ((_ADVERT, .15), (_SHARE, .2), (_COMMENTS, .35), (_SIDE, .35), (_NOTICE, .1), (_FOOTER, .8)) if r.random() < p]
        body = "".join(map(self._side, before)) + self._article() + "".join(map(self._side, after))
        if r.random() < 0.2:
            body = _closed(r.choice(['<div class="wrapper">', '<div id="page">', '<div class="container">', "<form>"]), body)
        return f"<html><head><title>{self._text(1, 9)}</title></head><body>{body}</body></html>"
