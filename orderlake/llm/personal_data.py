"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Identifiers are found as written, and also in disguise.  Transducers rewrite a
text to a normal form (look-alike letters and digits, spelled digits, "(at)"
and "dot"), and remember for each rewritten piece which characters it came
from, so an identifier found in the normal form is reported as a span of the
original text.  A bare "at" counts as "@" before any host name with a spelled
dot, and before a plain one unless the words ahead speak of a site ("visit us
at ...").  Disguised spans that overlap one found as written are dropped.

Spans are (kind, start, end) in code points, end exclusive.  Null and empty
texts have none.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Look-alikes of ASCII letters and signs in Cyrillic and Greek.
LOOKALIKES = dict(
    zip(
        "аеорсухіјѕԁһԛԝ" "АВЕЗКМНОРСТУХІЈЅ" "αορνικ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijsdhqw" "ABE3KMHOPCTYXIJS" "aopvik" "ABEZHIKMNOPTYX",
        strict=True,
    )
)
# Full-width forms stand at a fixed distance from ASCII; other scripts' digits have a decimal value.
_FOLD = (
    {ord(a): b for a, b in LOOKALIKES.items()}
    | {ord(a): b for a, b in zip("ſıİ", "siI", strict=True)}  # Latin letters that match s and i in any case
    | {c: str(int(chr(c))) for c in range(128, sys.maxunicode) if chr(c).isdecimal()}
    | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
)
_FOLDED = frozenset(map(chr, _FOLD))

# Digits spelled in English, German, French and Spanish, from 0 to 9.
SPELLED = """
zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve
"""
DIGITS = {w: str(d) for line in SPELLED.strip().splitlines() for d, w in enumerate(line.split())}
_DIGIT = "(?:" + "|".join(sorted(DIGITS, key=len, reverse=True)) + ")"
_DOT = "(?:dot|punkt|punto|point)"
# White space is taken from where it starts only, so long stretches of it are read once.
_SPACE = r"(?<!\s)\s++"
_BRACKETED_DOT = rf"(?:{_SPACE})?[\[({{<]\s*+(?:{_DOT}|\.)\s*+[\])}}>]\s*+"
_SPELLED_DOT = rf"(?:{_SPACE}{_DOT}\s++|{_BRACKETED_DOT})"
# What follows "at" in plain prose: "at the dot", "at this point", "at 5.pm".
_NOT_HOST = re.compile(
    rf"(?:(?:{_DIGIT}|[0-9]+){_SPELLED_DOT}){{3}}(?:{_DIGIT}|[0-9]+)\b"  # an IP address
    r"|(?:an?|the|this|that|these|those|each|every|some|any|no|what|which|my|your|his|her|its|our|their)\s"
    r"|(?:one|gun|knife|\w+ing)\s+point\s|[0-9]+\.[ap]m\b",
    re.IGNORECASE,
)
_NOT_ENDING = frozenset(
    "on or if up we he an the and of was for that with then they but you she when where his her not are were from have "
    "had has there here which who will would can could".split()
)
# Plain names that end so are files, as in "look at main.py".
_FILE_ENDINGS = frozenset(
    "py js ts txt md rst html htm xml json yaml yml csv pdf png jpg jpeg gif svg css java cpp php exe zip log cfg ini doc docx xls xlsx".split()
)
# Words before "at" and a plain host name that speak of a site, not of a mailbox, and words that lead up to such a noun.
_NOT_MAILBOX = frozenset(
    "us me them him it you look looked looking see seen find found available visit visited is are was were be been online "
    "hosted located served published listed read more here there website site page pages docs documentation and or code "
    "source homepage shop store order buy register download live work works worked working".split()
)
_BEFORE_NOUN = frozenset("a an the this that our my your its their his her more".split())
# The first characters of spelled digits and of "plus".
_INITIALS = "".join(sorted({w[0] for w in DIGITS} | {"p"}))
_DISGUISE = re.compile(
    # most places are ruled out by one character
    rf"""(?=[\s\[({{<]|\b[{_INITIALS}])(?:(?P<at>(?:{_SPACE})?[\[({{<]\s*+(?:at|@|arroba)\s*+[\])}}>]\s*+
      | (?<=\w)\s++(?:at|arroba)\s++(?=(?P<host>[\w-]+(?:(?:{_SPELLED_DOT}|\.)[\w-]+)+)))
    | (?P<dot>{_BRACKETED_DOT} | (?<=\w)\s++{_DOT}\s++(?=\w))
    | (?P<plus>\bplus\s++(?={_DIGIT}\b|[0-9]))
    | \b(?P<digit>{_DIGIT})\b(?:[\s-]++(?={_DIGIT}\b|[0-9]))?)""",
    re.IGNORECASE | re.VERBOSE,
)
# Every disguise holds one of these words or signs.
_HINT_WORDS = frozenset(DIGITS) | {"dot", "punkt", "punto", "point", "plus", "arroba"}
# Two patterns, as a search is quick where all matches start with one set of characters.
_HINT_BRACKET = re.compile(r"[\[({<]\s*+(?:at\b|[@.])", re.IGNORECASE)
_HINT_AT = re.compile(r"\sat\s++[\w-]+\.\w", re.IGNORECASE)
_WORD = re.compile(r"\w+")
_ENDING = re.compile(rf"(?:({_SPELLED_DOT})|\.)([a-z]{{2,24}}|xn--[a-z0-9-]+)(?![\w-])", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def written_spans(text: str) -> list[Span]:
    """Identifiers as written, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _words_before(text: str, end: int) -> list[str]:
    """The two words before a place, in lower case; empty where there are none."""
    words = []
    for _ in range(2):
        while end and text[end - 1].isspace():
            end -= 1
        start = end
        while start and not text[start - 1].isspace():
            start -= 1
        words.append(text[start:end].lower())
        end = start
    return words[::-1]


def _is_address(text: str, at: int, host: str) -> bool:
    """Whether a bare "at" at this place of the text, before ``host``, stands for "@"."""
    endings = [m for m in _ENDING.finditer(host) if m[2].lower() not in _NOT_ENDING and (m[1] or m[2].lower() not in _FILE_ENDINGS)]
    if not endings or _NOT_HOST.match(host):
        return False
    if any(m[1] for m in endings):
        return True
    words = _words_before(text, at)
    return words[-1] not in _NOT_MAILBOX and words[0] not in _BEFORE_NOUN and any(m[2] in (m[2].lower(), m[2].upper()) for m in endings)


def normal_form(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and its rewritten pieces: (start there, start and end in ``text``)."""
    if not _FOLDED.isdisjoint(set(text)):
        text = text.translate(_FOLD)  # one character for one
    parts, pieces, done, size = [], [(-1, 0, 0)], 0, 0
    if _HINT_WORDS.isdisjoint(_WORD.findall(text.lower())) and not (_HINT_BRACKET.search(text) or _HINT_AT.search(text)):
        return text, pieces
    for m in _DISGUISE.finditer(text):
        if m["host"] and not _is_address(text, m.start(), m["host"]):
            continue
        new = "@" if m["at"] else "." if m["dot"] else "+" if m["plus"] else DIGITS[m["digit"].lower()]
        parts += [text[done : m.start()], new]
        size += m.start() - done
        pieces.append((size, m.start(), m.end()))
        size, done = size + 1, m.end()
    return "".join([*parts, text[done:]]), pieces


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only in the normal form, as spans of the original text."""
    normal, pieces = normal_form(text)
    if normal == text:
        return []

    def source(place: int) -> tuple[int, int]:
        """The characters of ``text`` that a character of the normal form came from."""
        at, start, end = pieces[bisect_right(pieces, place, key=lambda piece: piece[0]) - 1]
        return (start, end) if place == at else (end + place - at - 1, end + place - at)

    return [(kind, source(start)[0], source(end - 1)[1]) for kind, start, end in written_spans(normal)]


def spans(text: str) -> tuple[list[Span], list[Span]]:
    """Identifiers as written, and all of them; both by kind and then by place."""
    written = written_spans(text)
    more = [s for s in disguised_spans(text) if all(s[2] <= w[1] or s[1] >= w[2] for w in written)]
    return written, sorted(written + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def join_spans(found: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of each document as text: (doc_id, written, spans), ``kind:start:end`` joined by commas."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            both = [spans(text or "") for text in batch.column(1).to_pylist()]
            columns = [pa.array([join_spans(found[k]) for found in both], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "written", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, written string, spans string"
    )


def redact(text: str) -> str:
    """The text with each identifier replaced by its kind, as in ``[EMAIL]``."""
    parts, done = [], 0
    for kind, start, end in sorted(spans(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` (if present) counted anew."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            place = batch.schema.get_field_index("text")
            texts = pa.array([None if t is None else redact(t) for t in batch.column(place).to_pylist()], pa.string())
            yield batch.set_column(place, batch.schema.field(place), texts.cast(batch.schema.field(place).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast(kind)))
    return cleaned
