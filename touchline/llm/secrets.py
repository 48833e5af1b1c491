"""Find credentials in texts that mix prose, source code and configuration.

Three patterns give the base: assignments to well-known names, access key ids and long
hexadecimal runs. Beyond them the text is lexed for assignments in the syntaxes of source
and configuration files (``name = "literal"``, ``"name": "literal"``, ``NAME=value``,
``name => 'literal'``, ``Authorization: Bearer value``). Each gives a name-literal pair; a name that
is assigned another name takes its literal, over any number of steps. A literal is a secret
if one of the names it reaches sounds sensitive and the literal itself looks
random enough not to be a word, a placeholder or a reference. It is also one if the first
pattern takes its beginning for a secret, and is then reported to its end.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A declared type, as in ``name: Optional[str] = "literal"``.
_TYPE = r"""(?:&(?:'\w++[ ])?)?[A-Za-z_][\w.]*+(?:\[[^\n="']{0,80}\]|<[^\n="]{0,80}>)?[?!]?"""
_PAIR = re.compile(r"""
    (?<![\w$.-])["']?(?P<name>[A-Za-z_$][\w$.-]*+)["']?\]?[ \t]*+
    (?:(?::[ \t]*+(?P<type>TYPE(?:[ \t]*+[|&][ \t]*+TYPE)*+)|string|\[\]byte)[ \t]*+(?==(?![=>])))?
    (?::=|=>|=(?!=)|:(?!:))[ \t]*+
    (?:(?:Bearer|Basic|Token)[ ]++)?
    (?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'
     |(?P<bare>(?:[^\s"'`,;(){}\[\]<>&]++|&(?![\w.-]++=))++))
    """.replace("TYPE", _TYPE), re.VERBOSE)
_NAME = re.compile(r"[A-Za-z_$][\w$.]*")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# Words that make a name sensitive by themselves, and those that do so before "key".
SENSITIVE = {"password", "passwd", "passphrase", "pwd", "pass", "secret", "token", "credential",
             "credentials", "auth", "authorization", "apikey"}
KEY_QUALIFIERS = {"access", "account", "api", "auth", "client", "encryption", "license", "master",
                  "private", "secret", "service", "shared", "signing", "storage"}
PLACEHOLDERS = ("example", "changeme", "placeholder", "your", "xxxx", "****", "redacted", "dummy")


def name_score(name: str) -> float:
    """How surely a name holds a secret, from 0 to 1."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    if SENSITIVE & set(words):
        return 1.0
    if any(b in ("key", "keys") and a in KEY_QUALIFIERS for a, b in zip(words, words[1:])):
        return 1.0
    return 0.65 if words and words[-1] in ("key", "salt", "pin", "cert", "signature") else 0.0


def literal_score(literal: str) -> float:
    """How random a literal looks, from 0 to 1: length, kinds of characters, variety. Over 0.9 only if it
    switches between letters and digits as often as generated keys do, which names of things don't."""
    if len(literal) < 8 or any(p in literal.lower() for p in PLACEHOLDERS):
        return 0.0
    if literal[0] in "$<{%" or any(c.isspace() for c in literal):
        return 0.0
    kinds = (any(c.islower() for c in literal) + any(c.isupper() for c in literal)
             + any(c.isdigit() for c in literal) + any(not c.isalnum() for c in literal))
    if not any(c.isdigit() for c in literal) and kinds < 3:
        return 0.0
    plain = "".join(filter(str.isalnum, literal))
    pieces = len(_NAME_WORD.findall(plain))
    return min(1.0 if pieces >= 6 and len(plain) <= 4 * pieces else 0.9, 0.2 * kinds + len(set(literal)) / 20)


def name_literal_pairs(text: str) -> Iterator[tuple[str, str, int, int]]:
    """``(name, literal, start, end)`` of each assignment; a name given another name's value
    yields the literal where it was written. What stands as a declared type counts as a name, too: in
    ``note: token = "literal"`` it is one."""
    known: dict[str, tuple[str, int, int]] = {}
    for m in _PAIR.finditer(text):
        group = m.lastgroup
        value, start, end = m[group], m.start(group), m.end(group)
        if group == "bare":
            value = value.rstrip(".")
            end = start + len(value)
            if _NAME.fullmatch(value) and value in known:
                value, start, end = known[value]
        if value:
            known[m["name"]] = (value, start, end)
            yield m["name"], value, start, end
            if m["type"]:
                yield m["type"], value, start, end


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _reaches(stretches: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the ordered, disjoint ``stretches`` covers all from ``start`` to ``end``."""
    at = bisect_right(stretches, start, key=lambda x: x[0]) - 1
    return at >= 0 and stretches[at][1] >= end


def secret_spans(text: str | None, threshold: float = 0.6) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then in the order of ``KINDS``."""
    if not text:
        return []
    assigns = "=" in text or ":" in text
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if assigns:
        assigned = [m.span() for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
        found += [("assign", s, e) for s, e in assigned]
        covered = _joined([(s, e) for _, s, e in found])
        found += [("named", s, e) for s, e in {
            (s, e) for name, value, s, e in name_literal_pairs(text)
            if not _reaches(covered, s, e)
            and (_reaches(assigned, s, s + 1) or name_score(name) * literal_score(value) >= threshold)}]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def masked(text: str | None) -> str | None:
    """``text`` with every secret replaced; overlapping spans are one."""
    parts, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(kind, start, end)``, for every row of
    ``docs(doc_id, text)``.

    A null or empty text has none. Repeated rows and rows without an id are scanned like any
    other; an empty table gives an empty one. Other columns are ignored.
    """
    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t)])

    return docs.select("doc_id", spans("text").alias("secrets"))


def mask_secrets(text: Column) -> Column:
    """The text with each secret replaced by a mark; null stays null."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return replaced(text)
