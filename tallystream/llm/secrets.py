"""Secrets in text that holds source code or configuration.

Three plain patterns catch known forms. A small lexer reads assignments of any notation as
pairs of a name and a literal: strings with escapes, joined or of several lines, indented
blocks, elements and bare words. It follows names that stand for earlier literals, and scores
each literal by the names it reaches."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import map_values, read_corpus
from tallystream.llm.spans import SPANS, Covered, Span, as_rows, count_kind, joined, of_kinds

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "literal")
THRESHOLD = 0.6

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A type between a name and "=": ": str", ": string | null", ": &'static str". A space must follow unless it ends like a
# string type, as "key: dmFsdWU=" holds a value.
ANNOTATION = (r"""[\x20\t]*:[\x20\t]*(?:&(?:'\w+[\x20\t]+)?(?:mut[\x20\t]+)?)?[A-Za-z_][\w.:]*+[?!*]*+"""
              r"""(?:[\x20\t]*\|[\x20\t]*[\w.\[\]]+)*+(?:[\x20\t]+|(?<=str)|(?<=tring))""")
# The same without a colon: "secret string", "secret As String", "secret VARCHAR(40)", "secret[40]".
TYPE_WORD = (r"""(?i:(?:[\x20\t]+as)?[\x20\t]+(?:string|text|n?(?:var)?char2?)(?:\([0-9a-z]+\))?|\[\w*\])[\x20\t]*""")
# A name up to the operator behind it: name =, "name":, name: type =, name :=, name =>, name ==
TARGET = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*+)(?:\\*+["'])?\]?(?:(?:{ANNOTATION}|{TYPE_WORD})(?=:?=(?![=>])))?"""
                    r"""[\x20\t]*(?:={2,3}|:=|=>|=|(:))""")
# Types with parameters, such as ": dict[str, str] =": where one starts, and the next place that ends or rules out one.
GENERIC = re.compile(r"[\x20\t]*&?[A-Za-z_][\w.:]*+[\[<]")
GENERIC_END = re.compile(r"""[\n"']|([\]>][?!*]*+(?:[\x20\t]*\|[\x20\t]*[\w.]+)*+[\x20\t]*)?=(?![=>])""")
# Comments without quotes and operators only, so that no assignment is read as part of one.
BLOCK_COMMENT = r"""/\*(?:[^*"'=:]++|\*(?!/))*+\*/"""
GAP = rf"""(?:\s++|(?:\#|//)[^\n"'=:]*+\n|{BLOCK_COMMENT})*+"""
BEFORE_VALUE = re.compile(rf"[\x20\t]*+(?:{BLOCK_COMMENT}[\x20\t]*+)?(?:\({GAP})?")
# Between strings that make up one literal: an operator of some language, a line's end, or nothing.
JOINT = re.compile(rf"{GAP}(?:\+|\.\.?|&|\|\||\\)?{GAP}")
# A string with its prefix: in three quotes, with escapes, ending in a lone backslash, raw, or inside another string.
STRING = re.compile("(?:[A-Za-z]{1,2}|[@$]{1,2})?(?:" + "|".join(
    [rf"{q * 3}((?:[^{q}\\]++|\\[\s\S]|{q}(?!{q}{q}))*+){q * 3}|{q}((?:[^{q}\\\n]++|\\.)*+){q}|{q}([^{q}\n]*+){q}" for q in "\"'"]
    + [r"`([^`]*+)`", r"""(\\+["'])([^\n]*?)\8"""]) + ")")
BARE = re.compile(r"""[^\s"',;(){}\[\]]+""")
OPERATOR = re.compile(r"\s*+[:=]")
BLOCK = re.compile(r"[\x20\t]*[|>][-+0-9]{0,2}[\x20\t]*\n")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>([^<>]++)</\1\s*+>")
QUOTES = "\"'`"
NAME_CHARACTERS = ascii_letters + digits + "_.-"
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# Parts of names that hold secrets, with how much each says.
SENSITIVE = {"password": 0.6, "passwd": 0.6, "pwd": 0.6, "passphrase": 0.6, "pass": 0.5, "secret": 0.6, "token": 0.5,
             "credential": 0.6, "credentials": 0.6, "apikey": 0.6, "auth": 0.4, "private": 0.4, "key": 0.4, "signature": 0.3}
# Names whose literal may be several words.
PHRASE_NAME = re.compile(r"passw(?:or)?d|pwd|pass[_.-]?phrase", re.I)
PLACEHOLDER = re.compile(r"^[<$%{\[]|example|changeme|placeholder|your[_-]|^(.)\1*$", re.I)
MIN_LENGTH = 8


def name_weight(name: str) -> float:
    """How much an assignment's target name speaks for a secret."""
    return max((SENSITIVE.get(part.lower(), 0.0) for part in NAME_PARTS.findall(name)), default=0.0)


def literal_weight(value: str, phrase: bool = False) -> float:
    """How random a literal looks: up to 0.4, from its characters' entropy and kinds. One of
    several words counts only as a `phrase`, by its entropy."""
    spaced = any(c.isspace() for c in value)
    if len(value) < MIN_LENGTH or PLACEHOLDER.search(value) or spaced and not phrase:
        return -1.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    if spaced:
        return min(0.2, entropy / 20)
    kinds = sum(any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper))
    return min(0.2, entropy / 20) + (0.1 if kinds > 1 else -0.1) + (0.1 if any(map(str.isdigit, value)) else 0.0)


class Literal(NamedTuple):
    """A literal's place from its first to its last character, and its value."""
    start: int
    end: int
    value: str


def of_lines(text: str, start: int, end: int) -> Literal | None:
    """A literal of several lines. Its value is made of the lines without inner spaces, as
    wrapped keys are, or else of all."""
    lines = [line.strip() for line in text[start:end].split("\n")]
    value = "".join(line for line in lines if not any(map(str.isspace, line))) or " ".join(lines).strip()
    inner = text[start:end]
    return Literal(start + len(inner) - len(inner.lstrip()), start + len(inner.rstrip()), value) if value else None


def read_strings(text: str, at: int) -> tuple[Literal | None, int]:
    """The literal that one string or several joined ones make up, and where it ends."""
    parts: list[tuple[int, int]] = []
    after = at
    while m := STRING.match(text, at):
        if parts and "\n" in text[after:at] and OPERATOR.match(text, m.end()):
            break  # the quoted name of the next line
        parts.append(m.span(m.lastindex))
        after = m.end()
        at = JOINT.match(text, after).end()
    if not parts:
        return None, after
    if len(parts) == 1 and "\n" in text[slice(*parts[0])]:
        return of_lines(text, *parts[0]), after
    return Literal(parts[0][0], parts[-1][1], "".join(text[a:b] for a, b in parts).replace("\\", "")), after


def read_block(text: str, name_at: int, at: int) -> tuple[Literal | None, int]:
    """The lines from `at` on that are indented deeper than the name they belong to."""
    column = name_at - text.rfind("\n", 0, name_at) - 1
    end = re.compile(rf"(?:\x20{{{column + 1},}}[^\n]*+(?:\n|\Z)|[\x20\t]*+\n)*+").match(text, at).end()
    return of_lines(text, at, end), end


def assignments(text: str) -> Iterator[tuple[list[str], Literal]]:
    """Names with the literal or the other name that is assigned to them, in the text's order.
    Each part of the text is read a fixed number of times."""
    at, names, type_ends = 0, [], GENERIC_END.finditer(text)
    type_end = next(type_ends, None)
    while target := TARGET.search(text, at):
        names.append(target[1])
        at = target.end()
        if target[2] and (generic := GENERIC.match(text, at)):
            while type_end and type_end.start() < generic.end():
                type_end = next(type_ends, None)
            if type_end and type_end[1]:
                at = type_end.end()
        if target[2] and name_weight(target[1]) and (block := BLOCK.match(text, at)):
            literal, at = read_block(text, target.start(), block.end())
        else:
            begin = BEFORE_VALUE.match(text, at).end()
            literal, after = read_strings(text, begin)
            if after > begin:
                at = after
            elif bare := BARE.match(text, begin):
                word, at = bare[0], bare.end()
                if word.endswith(":") or OPERATOR.match(text, at):  # a = b = "literal": go on with b
                    at = begin + len(word.rstrip(":").rstrip(NAME_CHARACTERS))
                    continue
                joint = JOINT.match(text, at)
                literal, after = read_strings(text, joint.end()) if joint[0].strip() else (None, at)
                if literal:  # name + "literal"
                    at = after
                else:
                    literal = Literal(*bare.span(), word)
        if literal:
            yield names, literal
        names = []


def assigned_literals(text: str) -> Iterator[tuple[Literal, float, bool]]:
    """Each literal with the largest weight of the names it is assigned to, directly or
    through other names, and whether one of them may hold several words."""
    values: dict[str, Literal] = {}
    weights: dict[Literal, float] = {}
    phrases: set[Literal] = set()
    elements = (([m[1]], of_lines(text, *m.span(2))) for m in ELEMENT.finditer(text) if name_weight(m[1]))
    for names, literal in chain(assignments(text), elements):
        if literal is None:
            continue
        literal = values.get(literal.value.rstrip("."), literal) if text[literal.start - 1] not in QUOTES else literal
        for name in names:
            values[name] = literal
            weights[literal] = max(weights.get(literal, 0.0), name_weight(name))
            if PHRASE_NAME.search(name):
                phrases.add(literal)
    yield from ((literal, weight, literal in phrases) for literal, weight in weights.items())


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of a text, by start, then by kind in the order of KINDS.

    The plain kinds always stay; a literal needs a score of THRESHOLD and must not overlap
    a plain one. A null text has none."""
    text = text or ""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [Span("assign", *m.span(), 0.9) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [Span("access", *m.span(), 0.9) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [Span("hex", *m.span(), 0.6) for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        plain = Covered(found)
        for literal, weight, phrase in assigned_literals(text):
            if weight and not plain.overlaps(literal.start, literal.end):
                score = weight + literal_weight(literal.value, phrase)
                if score >= THRESHOLD:
                    found.append(Span("literal", literal.start, literal.end, round(score, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document: `doc_id` and `found`, an array of spans with kind,
    start, end and score. Null and empty texts get an empty array. Other input columns are
    ignored."""
    return docs.select("doc_id", map_values(lambda text: as_rows(find_secrets(text)), SPANS)("text").alias("found"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the secrets in all documents."""
    found = secrets(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", *[count_kind("found", k).alias(f"n_{k}") for k in PLAIN_KINDS],
                        F.sha2(joined(of_kinds("found", PLAIN_KINDS)), 256).alias("base_sha256"),
                        joined("found").alias("spans"))
