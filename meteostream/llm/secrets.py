"""Find credentials in documents: fixed patterns, and literals assigned to sensitive names.

Beside three patterns for well-known forms, source code and configuration are read as
assignments.  A small lexer yields names, literals and operators; a literal belongs to the names
it is assigned to, also through other names (``part = "..."; db_password = part``) and through
``+``.  An unquoted value of a sensitive name runs to the next space or separator, whatever signs it
has.  A literal counts as a secret when the most telling of its names and its own randomness
together score high enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meteostream.llm.documents import documents, whole_text

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# How much a part of a name tells that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0,
             "token": 0.8, "credential": 0.8, "credentials": 0.8, "bearer": 0.7, "auth": 0.5, "private": 0.4,
             "signing": 0.4, "access": 0.3, "key": 0.3, "api": 0.3}
LEAST_NAME_SCORE = 0.6
LEAST_SCORE = 1.2
LEAST_LENGTH = 8

_LEXER = re.compile(r"""
    (?P<text>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*')
  | (?P<word>[A-Za-z0-9_$][A-Za-z0-9_$./+-]*)
  | (?P<assign>:=|=>|=(?!=)|:(?!:))
  | (?P<plus>\+)
  | (?P<end>[\n;,{}])
""", re.VERBOSE)
_WORD = re.compile(r"[A-Za-z0-9_$][A-Za-z0-9_$./+-]*")
# Commas, semicolons and operators belong to the value unless a space, the end or another assignment
# follows; closing brackets and quotes at its end do not.  References such as ${NAME} are no values.
_VALUE = re.compile(r"""
    [^\S\n]*(?!["'`]|\$?[{(]|[A-Za-z0-9_$.-]+\s*(?::=|=>|=(?!=)|:(?!:))\s*(?:["'\s]|$))
    ((?:[^\s,;]|[,;](?!\s|$|["']|[A-Za-z0-9_$.-]+[^\S\n]*[:=]))+)
""", re.VERBOSE)
_INNER_NAME = re.compile(r"[^\S\n]*([A-Za-z0-9_$.-]+)[:=]")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HINT = re.compile("pass|pwd|secret|token|credential|bearer|auth|private|signing|key", re.IGNORECASE)


def name_score(name: str) -> float:
    """How sensitive a name is by its parts, as in ``db_password`` or ``privateKey``."""
    parts = [x.lower() for x in _NAME_PARTS.findall(name)]
    return min(1.0, sum(SENSITIVE.get(x, 0.0) for x in set(parts)))


def randomness(literal: str) -> float:
    """0 for one repeated character to about 1 for random letters and digits."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return entropy / 5 * (1.0 if any(x.isdigit() for x in literal) else 0.6)


def _unquoted_value(text: str, position: int, constants: dict) -> tuple[int, int] | None:
    """The span of an unquoted value with signs that no name has; plain words are left to the lexer."""
    inner = _INNER_NAME.match(text, position)
    m = None if inner and name_score(inner[1]) else _VALUE.match(text, position)
    if not m:
        return None
    value = m[1].rstrip(")]}>\"'`,;")
    if not value or _WORD.fullmatch(value) or value in constants:
        return None
    return m.start(1), m.start(1) + len(value)


def assigned_literals(text: str) -> dict[tuple[int, int], set[str]]:
    """Spans of literals with every name they are assigned to, directly or through other names."""
    literals: dict[tuple[int, int], set[str]] = {}
    constants: dict[str, set[tuple[int, int]]] = {}
    target, previous, value, joined = None, None, set(), False
    position, sensitive = 0, False
    while m := _LEXER.search(text, position):
        kind, position = m.lastgroup, m.end()
        if kind == "assign":
            if previous is not None:  # in a: b = c, both names get the value
                target, value, joined = (target or []) + [previous], set(), True
                sensitive = sensitive or name_score(previous) >= LEAST_NAME_SCORE
            previous = None
            if sensitive and joined and (span := _unquoted_value(text, position, constants)):
                value, joined, position = {span}, False, span[1]
                for name in target:
                    constants[name] = value
                    literals.setdefault(span, set()).add(name)
            continue
        if kind == "end":
            target, previous, value, joined, sensitive = None, None, set(), False, False
            continue
        if kind == "plus":
            joined = True
            continue
        quoted = kind == "text"
        word = m[0][1:-1] if quoted else m[0]
        span = (m.start() + quoted, m.end() - quoted)
        if target and joined:
            known = None if quoted else constants.get(word)
            value = value | (known if known is not None else {span})
            for name in target:
                constants[name] = value
                for at in value:
                    literals.setdefault(at, set()).add(name)
            joined = False
        previous = word
    return literals


def find_secrets(text: str) -> list[tuple[str, int, int, str | None, float | None]]:
    """``(kind, begin, end, name, score)`` by begin, then kind; code points, end exclusive."""
    found = []
    if (":" in text or "=" in text) and _HINT.search(text):
        found += [("assign", m.start(), m.end(), None, None) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_LENGTH]
        for (begin, end), names in assigned_literals(text).items():
            if end - begin < LEAST_LENGTH:
                continue
            name = max(sorted(names), key=name_score)
            score = name_score(name) + randomness(text[begin:end])
            if name_score(name) >= LEAST_NAME_SCORE and score >= LEAST_SCORE:
                found.append(("literal", begin, end, name, score))
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None, None) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), None, None) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secrets(text: Column) -> Column:
    """The secrets of a text column as an array of structs; a null text has none."""
    @F.pandas_udf("array<struct<kind: string, begin: long, end: long, name: string, score: double>>")
    def scan(texts: pd.Series) -> pd.Series:
        keys = ("kind", "begin", "end", "name", "score")
        return pd.Series([[dict(zip(keys, x)) for x in find_secrets(text)] for text in texts], dtype=object)

    return scan.asNondeterministic()(F.coalesce(text, F.lit("")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, their digest, and all spans."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", secrets(whole_text(docs)).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"].cast("string"), x["end"].cast("string"))), ",")

    base = F.filter("found", lambda x: x["kind"] != "literal")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
                        count("literal").alias("n_literal"))
