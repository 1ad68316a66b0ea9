"""Personal data in texts, disguised spellings included, with its exact place.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand. Wherever it would change something that matters to them, such as "(at)",
"dot" or spelled digits, a transducer rewrites the text to its plain form: look-alike letters
become Latin, number words digits, and "at" and "dot" their signs. Every
character it writes remembers which source characters it came from, so what is
found in the plain form maps back to a span of the text as it was.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A find: code points from ``start`` to before ``end``."""

    start: int
    end: int
    kind: str


_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A look behind for a digit changes no match, but keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # Characters before this sign can't begin a later address: the sign itself would stand in it.
        done = domain.end() if domain else at + 1
        if domain:
            yield Span(start, done, "email")
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Personal data that stands in the text undisguised."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(Span(m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіјѕкмтвнАЕОРСУХІЈЅКМТВНοανρικΟΑΝΡΙΚΕΤΒΗΜΧ",
                      "aeopcyxijskmtbhAEOPCYXIJSKMTBHoavpikOANPIKETBHMX"))
#: English, German, French and Spanish digits, as they are spelled.
DIGITS = {word: str(n) for n, words in enumerate((
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve")) for word in words.split()}
_DIGIT = "|".join(sorted(DIGITS, key=len, reverse=True))
_REWRITE = re.compile(
    r"\s{0,3}[\(\[\{<]\s{0,3}(?P<at>at|ät|arroba)\s{0,3}[\)\]\}>]\s{0,3}"
    r"|\s{0,3}[\(\[\{<]\s{0,3}(?P<dot>dot|punkt|point|punto)\s{0,3}[\)\]\}>]\s{0,3}"
    r"|(?<=\w)\s{1,3}(?P<at2>at|arroba)\s{1,3}(?!(?:a|an|the|this|that|my|our)\b)(?=[\w.-]{1,63}\s{0,3}(?:[\(\[\{<]\s{0,3})?"
    r"(?:dot|punkt|point|punto|\.\w))"
    r"|(?<=\w)\s{1,3}(?P<dot2>dot|punkt|point|punto)\s{1,3}(?=\w)"
    rf"|\b(?P<digit>{_DIGIT})\b(?P<gap>[\s,]{{1,3}}(?=(?:{_DIGIT}|[0-9])\b))?"
    r"|\b(?P<plus>plus)\s{1,3}(?=[0-9]|(?:" + _DIGIT + r")\b)", re.I)
#: Every match of the above holds one of these words.
_KEYWORDS = frozenset([*DIGITS, *"at ät arroba dot punkt point punto plus".split()])
_WORD = re.compile(r"\w+")
#: Signs of an address, and characters whose plain form has digits or signs.
_SIGN = re.compile("[@" + "".join(
    re.escape(c) for c in map(chr, range(128, 0x110000)) if unicodedata.decomposition(c)
    and re.search(r"[\x200-9@.+()_%-]", unicodedata.normalize("NFKC", c))) + "]")
#: How far a find can reach: over spaces only where digits or their punctuation follow.
_REACH = re.compile(r"\x20*+(?:\S++|\x20++(?=[().0-9+-]))*+")


def rewrites(text: str) -> list[re.Match[str]]:
    """What ``_REWRITE`` finds in a text, tried only around its keywords."""
    found: list[re.Match[str]] = []
    done = 0
    for word in _WORD.finditer(text):
        if word[0].lower() in _KEYWORDS:
            # Up to three spaces, a bracket and three more spaces stand before the word.
            for at in range(max(done, word.start() - 7), word.start() + 1):
                if (m := _REWRITE.match(text, at)) and m.end() >= word.end():
                    found.append(m)
                    done = m.end()
                    break
    return found


def reveal(text: str, changes: list[re.Match[str]], first: int,
           last: int) -> tuple[str, list[int], list[int]]:
    """The plain form of ``text[first:last]``, and each character's start and end in ``text``.

    ``changes`` are the :func:`rewrites` within.
    """
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def write(plain: str, start: int, end: int) -> None:
        out.append(plain)
        starts.extend([start] * len(plain))
        ends.extend([end] * len(plain))

    def letters(start: int, end: int) -> None:
        if (part := text[start:end]).isascii():
            out.append(part)
            starts.extend(range(start, end))
            ends.extend(range(start + 1, end + 1))
            return
        for k in range(start, end):
            c = text[k]
            write(HOMOGLYPHS.get(c) or (unicodedata.normalize("NFKC", c) if c > " " else c),
                  k, k + 1)

    at = first
    for m in changes:
        letters(at, m.start())
        kind = m.lastgroup if m.lastgroup != "gap" else "digit"
        plain = ("@" if kind.startswith("at") else "." if kind.startswith("dot") else
                 "+" if kind == "plus" else DIGITS[m["digit"].lower()])
        write(plain, *(m.span("digit") if kind == "digit" else m.span()))
        at = m.end()
    letters(at, last)
    return "".join(out), starts, ends


def windows(text: str, changes: list[re.Match[str]]) -> list[list[int]]:
    """The parts of a text that hold all finds its plain form can add; no find crosses their ends."""
    found: list[list[int]] = []
    backwards, n = text[::-1], len(text)
    for start, end in sorted(m.span() for m in [*changes, *_SIGN.finditer(text)]):
        done = found[-1][1] if found else 0
        if found and end <= done:
            continue
        if start > done:
            start = n - _REACH.match(backwards, n - start, n - done).end()
        end = _REACH.match(text, end).end()
        if found and start <= done:
            found[-1][1] = end
        else:
            found.append([start, end])
    return found


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only the plain form of the text shows, apart from ``plain``."""
    changes = rewrites(text)
    known, taken = set(plain), sorted(plain)
    found: list[Span] = []
    k = 0
    for start, end in windows(text, changes):
        first = k
        while k < len(changes) and changes[k].end() <= end:
            k += 1
        shown, starts, ends = reveal(text, changes[first:k], start, end)
        for s in plain_spans(shown):
            span = Span(starts[s.start], ends[s.end - 1], s.kind)
            if span not in known and not any(t.start < span.end and span.start < t.end
                                             for t in taken + found):
                found.append(span)
    return found


def personal_data(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Find personal data in every ``text``.

    Returns ``doc_id`` and two arrays of ``(start, end, kind)`` in order of start:
    ``plain``, what stands in the text as it is, and ``disguised``, what its plain
    form adds; the two never overlap. Offsets are code points, ends exclusive. Null
    and empty texts hold nothing, repeated rows stay, and other columns are left out;
    with ``keep_text`` the text stays.
    """
    spans = ArrayType(StructType([StructField("start", IntegerType()),
                                  StructField("end", IntegerType()),
                                  StructField("kind", StringType())]))
    schema = StructType([docs.schema["doc_id"], StructField("plain", spans),
                         StructField("disguised", spans)])
    if keep_text:
        schema = schema.add("text", StringType())
    arrow = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, disguised = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                found = plain_spans(text)
                plain.append([s._asdict() for s in found])
                disguised.append([s._asdict() for s in disguised_spans(text, found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain, arrow), pa.array(disguised, arrow),
                 *([batch.column(1)] if keep_text else [])], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(find, schema)
