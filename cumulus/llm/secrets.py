"""Credentials left in text, found by reading assignments as a lexer does.

Source code and configuration share a small grammar: a name, an operator (``=``,
``:``, ``:=``, ``=>``) and a value, which is a literal, another name or several
of both joined by ``+``.  The lexer turns a text into such name-literal pairs.
Names that were given a literal before are constants; a value that mentions
one stands for the constant's literals, so ``a = "..."; password = a`` marks the
literal behind ``a``.  Each literal is scored by how sensitive the names are that
receive it and by how much it looks like a key and not like a word or a
placeholder.

Three fixed patterns with no doubt about them (``assign``, ``access`` and
``hex``) are always reported.  The lexer adds ``literal`` spans for what these
leave out: other names, quoted values with any characters, values far from their
name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
#: (pattern, group whose length counts, least length); shorter matches are dropped but still use up their text.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: How sensitive a word of a name is, 0 to 1.
NAME_WORDS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.9, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9, "token": 0.9,
    "apikey": 1.0, "bearer": 0.8, "auth": 0.7, "authorization": 0.8, "signature": 0.6, "salt": 0.6, "pin": 0.5,
}
#: Words that make "key" a secret one; a bare "key" often names a map entry.
KEY_WORDS = frozenset("api access private secret encryption signing master client auth ssh account".split())
PLACEHOLDER = re.compile(r"(?i)(x+|\*+|\.+|none|null|true|false|undefined|change_?me|example|placeholder|<[^>]*>|\$?\{[^}]*\}|your[-_ ].*)\Z")

_TOKEN = re.compile(r"""
    (?P<string>"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\]|\\.)*+`)
  | (?P<name>(?<![\w$.-])\$?\{?[A-Za-z_][\w.-]*+\}?(?![^\s"'`=:+;,(){}\[\]<>\#]))
  | (?P<bare>[^\s"'`=:+;,(){}\[\]<>\#]++)
  | (?P<op>:=|=>|==+|!=|<=|>=|[=:])
  | (?P<plus>\+)
  | (?P<end>\n|;|,|\#)
""", re.X)
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNS = frozenset(("=", ":", ":=", "=>"))
#: A line without one of these characters assigns nothing.
_OPERATOR = re.compile(r"[=:]")

Literal = tuple[int, int, str]


def sensitivity(name: str) -> float:
    """0 to 1: how surely a variable or field of this name holds a secret."""
    words = [w.lower() for w in _WORD.findall(name)]
    best = max((NAME_WORDS.get(w, 0.0) for w in words), default=0.0)
    if any(w in ("key", "keys") for w in words) and not KEY_WORDS.isdisjoint(words):
        best = 1.0
    return best


def strength(literal: str) -> float:
    """0 to 1: how much a value looks like a key; 0 for placeholders and text of several words."""
    if len(literal) < 6 or PLACEHOLDER.match(literal) or len(literal.split()) > 1:
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    classes = sum(any(test(c) for c in counts) for test in (str.islower, str.isupper, str.isdigit)) + any(not c.isalnum() for c in counts)
    return min(1.0, bits / 3) * (0.5 if classes == 1 else 1.0)


def assignments(text: str) -> Iterator[tuple[str, list[Literal]]]:
    """(name, literals) of every assignment, in text order, with constants replaced by their literals.

    A literal is (start, end, value) without its quotes.  Only lines with an
    operator are read, so prose costs one search.
    """
    constants: dict[str, list[Literal]] = {}
    at = 0
    while found := _OPERATOR.search(text, at):
        start = text.rfind("\n", at, found.start()) + 1 or at
        at = text.find("\n", found.end()) + 1 or len(text)
        for names, values in _read_line(text, start, at, constants):
            if values:
                for name in names:
                    constants[name] = values
                    yield name, values


def _read_line(text: str, start: int, end: int, constants: dict[str, list[Literal]]) -> Iterator[tuple[list[str], list[Literal]]]:
    """The assignments of one line: names that share a value (``a = b = "..."``) come together."""
    names: list[str] = []
    values: list[Literal] = []
    last = None  # the token before the current one, if it can be a name or a value
    joined = False

    def settle() -> None:
        nonlocal last
        if last is not None and names:
            values.extend(last[1])
        last = None

    for token in _TOKEN.finditer(text, start, end):
        kind, word = token.lastgroup, token.group()
        if kind == "op" and word in _ASSIGNS and last is not None and not values:
            names.append(last[0])
            last = None
        elif kind == "plus":
            settle()
            joined = bool(values)
        elif kind in ("end", "op"):
            settle()
            yield names, values
            names, values, joined = [], [], False
        elif kind in ("string", "name", "bare"):
            inner = (token.start() + 1, token.end() - 1) if kind == "string" else token.span()
            plain = text[inner[0]:inner[1]] if kind == "string" else word.strip("${}")
            literal = kind != "name" or any(c.isdigit() for c in plain)
            known = constants.get(plain, []) if kind == "name" else []
            if last is not None and names and not joined:
                # A value ends at the next word: "token: abc123 and more".
                settle()
                yield names, values
                names, values = [], []
            elif last is not None:
                settle()
            last = plain, known or ([(*inner, plain)] if literal else [])
    settle()
    yield names, values


def find_secrets_in(text: str | None, least_score: float = 0.6) -> list[tuple[str, int, int, str | None, float]]:
    """(kind, start, end, name, score) by start, then kind; positions count code points, the end is exclusive."""
    if not text:
        return []
    spans = [(kind, m.start(), m.end(), m.group(1) if kind == "assign" else None, 1.0)
             for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    covered = sorted((s[1], s[2]) for s in spans)
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for name, literals in assignments(text):
        if weight := sensitivity(name):
            for start, end, value in literals:
                score = weight * strength(value)
                if score >= least_score and score > best.get((start, end), (0.0,))[0]:
                    best[start, end] = score, name
    at = reach = 0
    for (start, end), (score, name) in sorted(best.items()):
        while at < len(covered) and covered[at][0] <= start:
            reach, at = max(reach, covered[at][1]), at + 1
        if end > reach:
            spans.append(("literal", start, end, name, score))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(text: Column, least_score: float = 0.6) -> Column:
    """Array of (kind, start, end, name, score) for each whole text; empty for null texts and texts without secrets.

    ``name`` is the variable or field that a secret was assigned to, null for
    keys known by their form alone.  Repeated rows get equal arrays.
    """
    @F.pandas_udf("array<struct<kind string, start long, end long, name string, score double>>")
    def scan(texts: pd.Series) -> pd.Series:
        fields = ("kind", "start", "end", "name", "score")
        return pd.Series([[dict(zip(fields, s)) for s in find_secrets_in(t, least_score)] for t in texts], dtype=object)

    return scan(text)
