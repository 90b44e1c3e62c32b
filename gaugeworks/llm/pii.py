"""Find and mask personal data, also where it is disguised.

Plain identifiers are found in the text as it stands.  Disguised ones are found
in a normalised copy, which two transducers write: the first replaces
look-alike characters one for one, the second rewrites "at"/"dot" disguises and
spelled digits and drops invisible characters.  The second keeps, for every
piece it copies or rewrites, where the piece came from, so a span found in the
normalised copy maps back to the characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from gaugeworks.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
Span = tuple[int, int, int]  # start, position in KINDS, end (exclusive)

# The local part is measured backwards from the "@", so that a long run of
# letters without one is read once and not once per letter.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    plain = sum(map(int, digits[::-2]))
    return (plain + sum(_LUHN_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written openly, leftmost and non-overlapping per kind."""
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text):
        before = text[done:m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            found.append((m.start() - local, EMAIL, m.end()))
            done = m.end()
        else:
            done = m.start()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), IP, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), CARD, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), PHONE, m.end()))
    return sorted(found)


# Cyrillic and Greek letters drawn like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O",
    "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "υ": "u",
    "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X",
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "․": ".", "。": ".",
}


class _Folding(dict):
    """Code point to its plain ASCII look, worked out when first met."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        digit = unicodedata.decimal(char, None)
        if digit is not None:
            plain = str(digit)
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_FOLDING = _Folding()

# Digits as they are spelled in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
_DOT = "(?:dot|punkt|point|punto)"
# Endings that make "at ... dot ..." an address without any brackets.
SPOKEN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "biz", "io", "co", "dev", "app", "ai", "eu", "uk", "de", "fr", "es", "pt", "br",
                  "ch", "nl", "pl", "ru", "jp", "cn", "ca", "au", "mx", "ar")
_HIDDEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
_LABEL = "[a-z0-9-]++"
_HIDDEN_DOT = rf"(?: {{0,2}}[\[({{<] {{0,2}}(?:{_DOT}|\.) {{0,2}}[\])}}>] {{0,2}})"
_BRACKETED = re.compile(rf"[\[({{<] {{0,2}}(?:(at|@)|{_DOT}|\.) {{0,2}}[\])}}>] {{0,2}}")
# A domain with a disguised dot; without one, "look at example.org" would be an address.
# A spoken dot needs a known ending behind it, as in "at the red dot on the wall" it is a dot.
_SPOKEN_AT = re.compile(rf" at (?={_LABEL}(?:(?:\.| dot ){_LABEL})*?(?:{_HIDDEN_DOT}[a-z0-9]| dot (?:{'|'.join(SPOKEN_ENDINGS)})\b))")
_SPOKEN_DOT = re.compile(r" dot (?=[a-z0-9])")
# "Point" and its like are common words, so they count between digits alone.
_SPOKEN_POINT = re.compile(rf" (?:punkt|point|punto) (?=[0-9]|{_DIGIT}\b)")
_ENDS_IN_DIGIT = re.compile(rf"(?:[0-9]|\b{_DIGIT})$")
# After a digit, "plus" adds.
_SPOKEN_DIGITS = re.compile(rf"\b(?:(?:(?<![0-9] )plus )?{_DIGIT}(?:[ -]{_DIGIT})*\b|(?<![0-9] )plus (?=[0-9]))")
_WORD = re.compile(r"[^ -]+")


def _rewrites(text: str, digit_words: bool) -> list[tuple[int, int, str]]:
    """Disguised pieces (start, end, plain form) of a lower-case text, in order."""
    found = [] if text.isascii() else [(*m.span(), "") for m in _HIDDEN.finditer(text)]
    for m in _BRACKETED.finditer(text):
        before = text[max(0, m.start() - 2):m.start()]
        found.append((m.start() - len(before) + len(before.rstrip(" ")), m.end(), "@" if m[1] else "."))
    found += [(*m.span(), "@") for m in _SPOKEN_AT.finditer(text)]
    found += [(*m.span(), ".") for m in _SPOKEN_DOT.finditer(text)]
    found += [(*m.span(), ".") for m in _SPOKEN_POINT.finditer(text) if _ENDS_IN_DIGIT.search(text, max(0, m.start() - 8), m.start())]
    for m in _SPOKEN_DIGITS.finditer(text) if digit_words else ():
        found.append((*m.span(), "".join("+" if w == "plus" else DIGIT_WORDS[w] for w in _WORD.findall(m[0]))))
    return sorted(found)


class Normalised:
    """A text without disguises, with the way back to the source characters."""

    def __init__(self, text: str, digit_words: bool = True):
        folded = text if text.isascii() else text.translate(_FOLDING)
        lower = folded.lower()
        if len(lower) != len(folded):  # a few letters grow in lower case
            lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in folded)
        pieces, self._at, self._from = [], [0], [(0, None)]  # (source start, source end of a rewritten piece)
        done = size = 0
        for start, end, new in _rewrites(lower, digit_words):
            if start < done:
                continue
            pieces += (folded[done:start], new)
            size += start - done
            if new:
                self._at.append(size)
                self._from.append((start, end))
            size += len(new)
            self._at.append(size)
            self._from.append((end, None))
            done = end
        self.text = "".join(pieces) + folded[done:] if pieces else folded

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind the normalised span."""
        i, j = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        (a, a_end), (b, b_end) = self._from[i], self._from[j]
        return (a if a_end else a + start - self._at[i]), (b_end or b + end - self._at[j])


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that the normalised copy shows and no plain one of their kind covers."""
    found, seen = [], {text}
    for digit_words in (True, False):  # a word like "one" can also just stand before a number
        normal = Normalised(text, digit_words)
        if normal.text in seen:
            continue
        seen.add(normal.text)
        for start, kind, end in plain_spans(normal.text):
            a, b = normal.source(start, end)
            if text[a:b] != normal.text[start:end] and not any(k == kind and s <= a and b <= e for s, k, e in (*plain, *found)):
                found.append((a, kind, b))
    return found


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and plain and disguised ones together, by start and kind."""
    plain = plain_spans(text)
    return plain, sorted({*plain, *disguised_spans(text, plain)})


def masked(text: str, spans: list[Span]) -> str:
    """The text with each stretch of touching spans replaced by its first kind."""
    pieces, done, i = [], 0, 0
    while i < len(spans):
        start, kind, end = spans[i]
        i += 1
        while i < len(spans) and spans[i][0] < end:
            end = max(end, spans[i][2])
            i += 1
        pieces += (text[done:start], f"[{KINDS[kind].upper()}]")
        done = end
    return "".join(pieces) + text[done:]


_SPANS = ArrayType(StructType().add("start", "integer").add("kind", "string").add("end", "integer"))


@F.pandas_udf(StructType().add("plain", _SPANS).add("spans", _SPANS))
def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    def rows(found: list[Span]) -> list[dict]:
        return [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in found]

    for batch in texts:
        both = [all_spans(t or "") for t in batch]
        yield pd.DataFrame({"plain": [rows(p) for p, _ in both], "spans": [rows(s) for _, s in both]})


@F.pandas_udf(StringType())
def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([None if t is None else masked(t, all_spans(t)[1]) for t in batch], dtype=object)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add a struct of ``plain`` and all ``spans`` (start, kind, end) per row.

    Offsets count code points, the end is exclusive.  NULL and empty texts have
    no spans.  Every row is judged alone, so repeated rows get equal spans, and
    all other columns pass through; a column named like ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(into, _spans(docs[text]))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span in the text by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    NULL texts stay NULL; all other columns pass through.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(text, _masked(docs[text]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
