"""Cut a web page into blocks of text, with what a classifier needs to know of each."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

#: Elements whose content is never text of the page.
_HIDDEN = "script|style|title|template|noscript|svg|iframe|object|select|textarea"
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""  # a self-closed drawing is empty
    rf"|<(?P<hidden>{_HIDDEN})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|</?[a-z][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]{2,}")
PATH_SLOTS, WORD_SLOTS, NUMBERS = 96, 32, 8
WIDTH = PATH_SLOTS + WORD_SLOTS + NUMBERS


@dataclass
class Block:
    """Text between two block-level tags, the names on its path, and how much of it is links."""

    text: str
    path: tuple[str, ...]
    linked: int


def _names(tag: str, rest: str) -> tuple[str, ...]:
    found = " ".join("".join(m) for m in _NAMES.findall(rest)) if rest else ""
    parts = _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", found).lower()) if found else ()
    return (f"<{tag}>", *(f".{p}" for p in parts))


def blocks(page: str | None) -> list[Block]:
    """The page's blocks in order; character references are decoded and white space is single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, done, page = 0, False, 0, page or ""

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(n for _, names in stack for n in names), linked))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > done:
            parts.append(page[done:m.start()])
            linked += (m.start() - done) * in_link
        done = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            in_link = not m["end"] if tag == "a" else in_link
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if m["end"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        else:
            in_link = False
            if stack and stack[-1][0] in ("p", "li") and (tag == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()  # these end where the next block starts
            if tag not in _VOID:
                stack.append((tag, _names(tag, m["rest"] or "")))
    parts.append(page[done:])
    close()
    return found


@lru_cache(maxsize=100_000)
def _slot(name: str, slots: int) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % slots


def features(found: list[Block]) -> np.ndarray:
    """One row per block: hashed names of its path, hashed words, and its form."""
    x = np.zeros((len(found), WIDTH), np.float32)
    for i, b in enumerate(found):
        for depth, name in enumerate(reversed(b.path)):
            x[i, _slot(name, PATH_SLOTS)] += 1.0 if depth < 6 else 0.5
        words = b.text.lower().split()
        slots = np.bincount([_slot(w, WORD_SLOTS) for w in words], minlength=WORD_SLOTS)
        x[i, PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = slots / np.sqrt((slots ** 2).sum())
        n = len(b.text)
        x[i, -NUMBERS:] = (np.log1p(len(words)) / 4, min(1.0, b.linked / n), float(b.text[-1] in ".!?:\"”»"), n / len(words) / 10,
                           b.text.count(",") / len(words), float("©" in b.text), i / len(found), 1 / (1 + i))
    return np.minimum(x, 3)
