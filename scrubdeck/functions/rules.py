"""Ordered rewrite rules, folded into one native expression.

A rule list is short configuration (``pattern -> replacement`` pairs written in
Python regular-expression syntax).  It is read once on the driver, translated to
Java regex syntax, and turned into ``regexp_replace`` calls: every rule is applied,
in order, to the previous rule's result, replacing all non-overlapping matches left to right.

The two syntaxes look alike but differ in what ``\\w``, ``\\s``, ``\\b``, ``\\v``, ``.`` and
``$`` match, in what ``[`` and ``&&`` mean inside a character class, in open repeat
counts such as ``{,3}``, and in group names.  Each of these is written out in
the form that matches the same text in Java.  Named groups become numbered ones.
What Java cannot express raises ``ValueError`` on the driver, before any row is read.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REPLACEMENT_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "f": "\f", "v": "\v",
                        "a": "\a", "b": "\b", "\\": "\\"}

# What Python's classes hold, as members of a Java character class.
_CLASSES = {"d": r"\p{Nd}", "w": r"\p{L}\p{N}_",
            "s": r"\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"}
_WORD = f"[{_CLASSES['w']}]"
_ANCHORS = {"A": r"\A", "Z": r"\z",
            "b": f"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
            "B": f"(?:(?<={_WORD})(?={_WORD})|(?<!{_WORD})(?!{_WORD}))"}
_CONTROL = {"a": 7, "b": 8, "t": 9, "n": 10, "v": 11, "f": 12, "r": 13}
_REPEAT = re.compile(r"\{(\d*)(,?)(\d*)\}")
#: Rules in one nest of calls.
NESTED_RULES = 50
_HEX_ESCAPE = re.compile(r"x([0-9a-fA-F]{2})|u([0-9a-fA-F]{4})|U([0-9a-fA-F]{8})")


@dataclass(frozen=True)
class RewriteRule:
    pattern: str
    replacement: str

    def java_pattern(self) -> str:
        return translate_pattern(self.pattern)

    def java_replacement(self) -> str:
        return translate_replacement(self.replacement, re.compile(self.pattern))


def _char(code: int) -> str:
    return rf"\x{{{code:X}}}"


def _escaped_char(text: str, i: int, in_class: bool) -> tuple[str, int] | None:
    """The Java form of an escape for a single character (``i`` is after the backslash), and its end."""
    ch = text[i]
    if found := _HEX_ESCAPE.match(text, i):
        return _char(int(found[found.lastindex], 16)), found.end()
    if ch == "N":
        end = text.index("}", i)
        return _char(ord(unicodedata.lookup(text[i + 2:end]))), end + 1
    octal = re.compile(r"0[0-7]{0,2}|[0-3][0-7]{2}" + ("|[0-7]{1,2}" if in_class else "")).match(text, i)
    if octal:
        return _char(int(octal[0], 8)), octal.end()
    if ch in _CONTROL and (in_class or ch != "b"):
        return _char(_CONTROL[ch]), i + 1
    if not ch.isalnum():
        return ("\\" + ch if ch.isascii() else ch), i + 1
    return None


def _character_class(pattern: str, i: int) -> tuple[str, int]:
    """Translate the class whose ``[`` is at ``i``; returns its Java form and its end."""
    i += 1
    negated = pattern[i] == "^"
    i += negated
    members, complements, first = [], [], True
    while first or pattern[i] != "]":
        ch = pattern[i]
        if ch == "\\":
            nxt = pattern[i + 1]
            if nxt in "dws":
                members.append(_CLASSES[nxt])
                i += 2
            elif nxt in "DWS":  # as an alternative of its own: Java's nested classes differ by version
                complements.append(f"[^{_CLASSES[nxt.lower()]}]")
                i += 2
            else:
                member, i = _escaped_char(pattern, i + 1, in_class=True)
                members.append(member)
        else:
            members.append("\\" + ch if ch in "[]&^" else ch)
            i += 1
        first = False
    own = "".join(members)
    if not complements:
        return f"[{'^' * negated}{own}]", i + 1
    either = "|".join(([f"[{own}]"] if own else []) + complements)
    return (f"(?:(?!{either})(?s:.))" if negated else f"(?:{either})"), i + 1


def translate_pattern(pattern: str) -> str:
    """Python regex pattern -> Java regex pattern that matches the same text."""
    compiled = re.compile(pattern)  # rejects invalid Python syntax
    if compiled.flags & (re.VERBOSE | re.ASCII):
        raise ValueError(f"verbose and ASCII-only patterns are not supported: {pattern!r}")
    out = ["(?d)"]  # only a line feed ends a line
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            nxt = pattern[i + 1]
            if nxt in _ANCHORS:
                out.append(_ANCHORS[nxt])
                i += 2
            elif nxt in "dwsDWS":
                out.append(f"[{'^' * nxt.isupper()}{_CLASSES[nxt.lower()]}]")
                i += 2
            elif single := _escaped_char(pattern, i + 1, in_class=False):
                out.append(single[0])
                i = single[1]
            else:
                number = re.compile(r"\d{1,2}").match(pattern, i + 1)
                if not number:
                    raise ValueError(f"escape \\{nxt} is not supported: {pattern!r}")
                out.append(rf"(?:\{number[0]})")  # a digit that follows is no part of it
                i = number.end()
        elif ch == "[":
            translated, i = _character_class(pattern, i)
            out.append(translated)
        elif ch == "{":
            repeat = _REPEAT.match(pattern, i)
            if repeat and repeat[0] != "{}":
                out.append(f"{{{repeat[1] or 0}{repeat[2]}{repeat[3]}}}")
                i = repeat.end()
            else:
                out.append(r"\{")
                i += 1
        elif ch == "}":
            out.append(r"\}")
            i += 1
        elif pattern.startswith("(?P<", i):
            out.append("(")
            i = pattern.index(">", i) + 1
        elif pattern.startswith("(?P=", i):
            end = pattern.index(")", i)
            out.append(rf"(?:\{compiled.groupindex[pattern[i + 4:end]]})")
            i = end + 1
        elif pattern.startswith("(?#", i):
            i = pattern.index(")", i) + 1
        elif pattern.startswith("(?(", i):
            raise ValueError(f"conditional groups are not supported: {pattern!r}")
        elif flags := re.compile(r"\(\?([a-zA-Z]*)(-[a-zA-Z]+)?(?=[:)])").match(pattern, i):
            if set(flags[0]) & set("aLx"):
                raise ValueError(f"flags {flags[0]}) are not supported: {pattern!r}")
            # letters beyond ASCII have two cases as well
            out.append(flags[0].replace("u", "").replace("i", "iu"))
            i = flags.end()
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def translate_replacement(replacement: str, compiled: re.Pattern) -> str:
    """Python ``re.sub`` template -> Java ``Matcher.appendReplacement`` template."""
    out = []
    i = 0
    n = len(replacement)

    def group_ref(ref: str) -> str:
        if ref.isdigit():
            if int(ref) > compiled.groups:
                raise ValueError(f"invalid group reference {ref} in {replacement!r}")
            return "$" + str(int(ref))
        if ref not in compiled.groupindex:
            raise ValueError(f"unknown group name {ref!r} in {replacement!r}")
        return "$" + str(compiled.groupindex[ref])

    while i < n:
        ch = replacement[i]
        if ch == "\\" and i + 1 < n:
            nxt = replacement[i + 1]
            if nxt == "g":
                m = re.match(r"\\g<([^>]+)>", replacement[i:])
                if not m:
                    raise ValueError(f"bad group reference in {replacement!r}")
                out.append(group_ref(m.group(1)))
                i += m.end()
                continue
            if nxt.isdigit():
                if nxt == "0" or (i + 2 < n and replacement[i + 2] in "01234567"
                                  and nxt in "01234567" and i + 3 < n
                                  and replacement[i + 3] in "01234567"):
                    raise ValueError(f"octal escapes are not supported: {replacement!r}")
                digits = nxt
                if i + 2 < n and replacement[i + 2].isdigit():
                    digits += replacement[i + 2]
                out.append(group_ref(digits))
                i += 1 + len(digits)
                continue
            if nxt in _REPLACEMENT_ESCAPES:
                out.append(_literal(_REPLACEMENT_ESCAPES[nxt]))
                i += 2
                continue
            if nxt.isascii() and nxt.isalpha():
                raise ValueError(f"bad escape \\{nxt} in {replacement!r}")
            out.append(_literal("\\") + _literal(nxt))
            i += 2
            continue
        out.append(_literal(ch))
        i += 1
    return "".join(out)


def _literal(ch: str) -> str:
    # Java treats '\' and '$' specially; a digit is escaped so that it can never
    # extend a preceding group number.
    return ("\\" + ch) if (ch in "\\$" or ch.isdigit()) else ch


def apply_rules(c, rules: list[RewriteRule]) -> Column:
    """Apply every rule in order to ``c``; null stays null.

    A short list is one nest of ``regexp_replace`` calls.  A longer one is cut into such nests,
    and a fold runs them one after the other: an expression never gets deeper than
    NESTED_RULES, and every pattern stays a constant that a task compiles once.
    """
    col = F.col(c) if isinstance(c, str) else c
    nests = [rules[i:i + NESTED_RULES] for i in range(0, len(rules), NESTED_RULES)]
    if len(nests) < 2:
        return _nested(col, rules)

    def step(text, k):
        return reduce(lambda case, i: case.when(k == i, _nested(text, nests[i])),
                      range(1, len(nests)), F.when(k == 0, _nested(text, nests[0])))

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(nests) - 1)), col, step)


def _nested(col: Column, rules: list[RewriteRule]) -> Column:
    return reduce(lambda text, rule: F.regexp_replace(text, F.lit(rule.java_pattern()), F.lit(rule.java_replacement())),
                  rules, col)


def collect_rules(rules: DataFrame, order: str = "rule_no", pattern: str = "pattern",
                  replacement: str = "replacement") -> list[RewriteRule]:
    """Bring a rule table to the driver, in application order.

    The table is configuration kept by hand, so it fits the driver whatever the
    size of the listings.
    """
    rows = (rules.where(F.col(pattern).isNotNull())
            .orderBy(F.col(order).asc_nulls_last())
            .select(pattern, replacement)
            .collect())
    return [RewriteRule(r[0], r[1] if r[1] is not None else "") for r in rows]
