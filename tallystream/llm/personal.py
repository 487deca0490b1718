"""Personal data in text: patterns propose spans, checksums confirm them, and words
nearby raise or lower the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import map_values, read_corpus
from tallystream.llm.spans import SPANS, Covered, Span, as_rows, count_kind, joined, of_kinds

# Found by pattern and checksum alone.
PLAIN_KINDS = ("email", "ip", "card", "phone")
# Found as well where a checksum or a word nearby speaks for them.
KINDS = (*PLAIN_KINDS, "iban", "local_phone", "id_number")
THRESHOLD = 0.5
CONTEXT = 40  # characters before and after a span in which words count

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The start of an account number; the group holds what may follow, later words in capitals included.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")
# How many characters an account number has, by country.
IBAN_LENGTH = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3,5}\)?[\x20.-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![\w-])")
ID_NUMBER = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")
# Words near a span that speak for a kind, in the languages of the corpus.
SPEAKS_FOR = {
    "email": re.compile(r"\b(e-?mail|mail|contact|kontakt|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|client|address|adresse)\b", re.I),
    "card": re.compile(r"\b(card|credit|visa|mastercard|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|telephone|call|fax|mobile|telefon|anruf|t[ée]l[ée]phone|tel[ée]fono)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
    "id_number": re.compile(r"\b(ssn|social security|national id|id number)\b", re.I),
}
SPEAKS_FOR["local_phone"] = SPEAKS_FOR["phone"]
SPEAKS_AGAINST = re.compile(r"\b(version|isbn|order|invoice|example)\b", re.I)
# Score before words nearby count. The plain kinds are sure by their pattern or checksum.
BASE_SCORE = {"email": 0.9, "ip": 0.75, "card": 0.9, "phone": 0.8, "iban": 0.8, "local_phone": 0.3, "id_number": 0.3}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the two check digits of a bank account number fit the rest."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Each account number up to the word end where its length and check digits fit; for a
    country without a known length, the last one where the check digits do."""
    done = 0
    for m in IBAN.finditer(text):
        start, end = m.start(), m.end(1)
        while start >= done and end >= start + 15:
            number = text[start:end].replace(" ", "")
            if 15 <= len(number) == IBAN_LENGTH.get(number[:2], len(number)) and mod_97(number):
                yield start, end
                done = end
                break
            end = text.rfind(" ", start, end)


def digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign, back over the local part and on over the domain, so that long
    runs of such characters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that fit a pattern and its checksum."""
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in _ibans(text))
    yield from (("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 12)
    yield from (("id_number", *m.span()) for m in ID_NUMBER.finditer(text))


def find_personal_data(text: str | None) -> list[Span]:
    """All personal data of a text, by kind in the order of KINDS, then by start.

    The plain kinds always stay, with their score; the others need a score of THRESHOLD
    and must not overlap a plain one. A null text has none."""
    text = text or ""
    found: list[Span] = []
    last, covered = None, Covered([])
    for kind, start, end in _proposals(text):
        plain = kind in PLAIN_KINDS
        if kind != last:  # spans of one kind do not overlap
            last, covered = kind, Covered(found)
        if not plain and covered.overlaps(start, end):
            continue
        around = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
        score = BASE_SCORE[kind] + 0.3 * bool(SPEAKS_FOR[kind].search(around)) - 0.3 * bool(SPEAKS_AGAINST.search(around))
        if plain or score >= THRESHOLD:
            found.append(Span(kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document: `doc_id` and `found`, an array of spans with
    kind, start, end and score. Null and empty texts get an empty array. Other input
    columns are ignored."""
    return docs.select("doc_id", map_values(lambda text: as_rows(find_personal_data(text)), SPANS)("text").alias("found"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in all documents."""
    found = personal_data(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", *[count_kind("found", k).alias(f"n_{k}") for k in PLAIN_KINDS],
                        F.sha2(joined(of_kinds("found", PLAIN_KINDS)), 256).alias("base_sha256"),
                        joined("found").alias("spans"))
