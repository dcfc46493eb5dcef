"""Splitting HTML into leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: Elements whose content is never text of the page; those of the second kind run to the page's end when unclosed.
SILENT = {"noscript", "template", "svg", "iframe", "select", "button"}
RAW = {"script", "style", "textarea", "title"}
CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.IGNORECASE) for name in SILENT | RAW}
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(/?)([a-z][\w:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-z][\w:-]*)([^>]*)>|<[!?/][^>]*>""",
                   re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
LETTERS = re.compile(r"[a-z]+")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that end an open element of these names when they start.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table"}


class Block(NamedTuple):
    path: tuple[str, ...]  # tags from the outermost, and words of their class, id and role
    text: str
    linked: int  # characters inside links


def blocks(html: str) -> list[Block]:
    """The page's leaf blocks in order, with references decoded and white space made single."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = links = 0
    unclosed: set[str] = set()  # silent elements without a closing tag in the rest of the page

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append(Block(tuple(w for _, words in stack for w in words), text, linked))
        parts.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        close_block()
        del stack[depth:]

    while m := TOKEN.search(html, at):
        if m.start() > at:
            parts.append(html[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        ending, attributes = m[1] or m[4], m[3] or m[6] or ""
        if name in CLOSING:
            if not ending and name not in unclosed and not (name == "svg" and attributes.endswith("/")):
                if end := CLOSING[name].search(html, at):
                    at = end.end()
                elif name in RAW:
                    at = len(html)
                else:
                    unclosed.add(name)
            continue
        if name == "br":
            parts.append(" ")
        if name in INLINE or not name:
            if name == "a":
                links = 0 if ending else 1
            continue
        if ending:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    pop_to(depth)
                    break
            continue
        close_block()
        links = 0
        closes = ENDS.get(name, set()) | {"p"}
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in closes:
                pop_to(depth)
                break
            if stack[depth][0] in HOLDERS:
                break
        if name not in VOID:
            words = [w for value in NAMED.findall(attributes) for w in LETTERS.findall(value.lower())]
            stack.append((name, (() if name in ("html", "body") else (f"<{name}>",)) + tuple(words)))
    parts.append(html[at:])
    close_block()
    return found
