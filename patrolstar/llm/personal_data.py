"""Find and mask personal data, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
their patterns.  Disguised ones are found the same way after transducers have
rewritten the text: look-alike letters to ASCII, spelled digits to digits,
"(at)" and "dot" to their signs.  Every transducer keeps, for each character
that it writes, the place in the source it came from, so that a find in the
rewritten text is reported, and masked, at its place in the original.  Numbers
of which only some digits are spelled are rewritten one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"

LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and those Latin letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαορνκιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abekmhopctyxijsdqwABEKMHOPCTYXIJSaopvkiABEZHIKMNOPTYX", strict=True))
LOOK_ALIKES |= {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}  # full-width forms
LOOK_ALIKE = re.compile("[" + "".join(LOOK_ALIKES).replace("［", "").replace("］", "") + "［］]")
# Look-alikes matter inside an otherwise Latin or numeric token, not in Cyrillic or Greek prose.
MIXED = re.compile(f"[０-９＠]|[A-Za-z0-9@.]{LOOK_ALIKE.pattern}|{LOOK_ALIKE.pattern}[A-Za-z0-9@.]")
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
SPELLED = re.compile(rf"(?<![a-z]){_WORD}(?:[ ,-]{{1,2}}(?:{_WORD}(?![a-z])|[0-9])){{6,}}", re.IGNORECASE)
SPELLED_DIGIT = re.compile(rf"{_WORD}|[0-9]", re.IGNORECASE)
# Numbers of written and spelled digits, with the signs that may part them.
NUMBER_WORD = re.compile(rf"(?<![a-z]){_WORD}(?![a-z])", re.IGNORECASE)
_DIGIT = rf"(?:{NUMBER_WORD.pattern}|[0-9])"
NUMBER = re.compile(rf"\+?{_DIGIT}(?:[ ,.()-]{{0,4}}+{_DIGIT}){{3,}}+", re.IGNORECASE)
# In such a number: its words, and what parts them from other digits.
NUMBER_PART = re.compile(rf"{_WORD}|(?<=[a-z])[ ,-]{{1,2}}(?=[a-z0-9])|(?<=[0-9])[ ,-]{{1,2}}(?=[a-z])", re.IGNORECASE)
FIRST_WORD = re.compile(rf"{_WORD}[ ,.()-]+", re.IGNORECASE)
LAST_WORD = re.compile(rf"(?<=[ ,.()-]){_WORD}\Z", re.IGNORECASE)
# "dot" in running prose is no sign; before one of these it ends a domain.
ENDINGS = "com|org|net|edu|gov|info|io|co|ai|app|dev|eu|uk|de|fr|es|it|nl|us|ca|au|in|jp|ch|at|be|se|no|dk|pl|br"
SIGN = re.compile(r" ?(?:\( ?(at|dot) ?\)|\[ ?(at|dot) ?\]|\{ ?(at|dot) ?\}) ?", re.IGNORECASE)
WRITTEN_ADDRESS = re.compile(r"(?<![a-z0-9._%+-])[a-z0-9._%+-]+( at )[a-z0-9-]+(?:(?: dot |\.)[a-z0-9-]+)*( dot )"
                             rf"(?:{ENDINGS})(?![a-z0-9])", re.IGNORECASE)
WRITTEN_SIGN = re.compile(r" (at|dot) ", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Rewritten(NamedTuple):
    """Text with, for each character, where its source begins and ends."""

    text: str
    starts: list[int]
    ends: list[int]

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Replace ascending, disjoint ranges; each new character stands for
        the whole range it replaces."""
        text, starts, ends, done = [], [], [], 0
        for start, end, new in edits:
            text += (self.text[done:start], new)
            starts += self.starts[done:start] + [self.starts[start]] * len(new)
            ends += self.ends[done:start] + [self.ends[end - 1]] * len(new)
            done = end
        return Rewritten("".join([*text, self.text[done:]]), starts + self.starts[done:], ends + self.ends[done:])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in text.split(".")))
    digits = _digits(text)
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and _luhn(digits)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each plain find, leftmost first within a kind."""
    found = [("email", *span) for span in _emails(text)]
    if DIGIT.search(text):
        for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def partly_spelled_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Finds in numbers that mix spelled and written digits.  A word at either
    end may belong to the prose around: the number is also tried without it."""
    for m in NUMBER.finditer(text):
        if not NUMBER_WORD.search(m[0]):
            continue
        first, last = FIRST_WORD.match(m[0]), LAST_WORD.search(m[0], max(0, len(m[0]) - 6))
        starts = [m.start(), m.start() + first.end()] if first else [m.start()]
        ends = [m.end(), m.start() + last.start()] if last else [m.end()]
        for start, end in product(starts, ends):
            part = text[start:end].rstrip(" ,.()-")
            number = Rewritten(part, list(range(start, end)), list(range(start + 1, end + 1))).replace(
                [(p.start(), p.end(), DIGIT_WORDS.get(p[0].lower(), "")) for p in NUMBER_PART.finditer(part)])
            found = [(kind, number.starts[low], number.ends[high - 1]) for kind, low, high in plain_spans(number.text)]
            if found := [f for f in found if NUMBER_WORD.search(text[f[1]:f[2]])]:
                yield from found
                break


def _continues(kind: str, before: str, after: str) -> bool:
    """Whether words around a find are more of its digits: one may be prose."""
    return kind != "ip" and len(NUMBER_WORD.findall(before)) + len(NUMBER_WORD.findall(after)) > 1


def _signs(m: re.Match) -> tuple[int, int, str]:
    return m.start(), m.end(), "@" if "at" in m[0].lower() else "."


TRANSDUCERS: tuple[tuple[Callable[[str], bool], Callable[[str], list[tuple[int, int, str]]]], ...] = (
    (lambda t: not t.isascii() and bool(MIXED.search(t)),
     lambda t: [(m.start(), m.end(), LOOK_ALIKES[m[0]]) for m in LOOK_ALIKE.finditer(t)]),
    (lambda t: bool(SPELLED.search(t)),
     lambda t: [(m.start(), m.end(), "".join(DIGIT_WORDS.get(d.lower(), d) for d in SPELLED_DIGIT.findall(m[0])))
                for m in SPELLED.finditer(t)]),
    (lambda t: bool(SIGN.search(t)), lambda t: [_signs(m) for m in SIGN.finditer(t)]),
    (lambda t: " dot " in t.lower(),
     lambda t: [_signs(s) for m in WRITTEN_ADDRESS.finditer(t) for s in WRITTEN_SIGN.finditer(t, m.start(), m.end())]),
)


def personal_spans(text: str) -> list[Span]:
    """All finds by start, then kind.  Disguised ones overlap a plain find of
    their kind only where two or more spelled digits continue its number.
    Positions are code points, ends exclusive."""
    plain = plain_spans(text)
    spans = [Span(*found, False) for found in plain]
    rewritten = None
    for wanted, edits in TRANSDUCERS:
        current = rewritten.text if rewritten else text
        if wanted(current) and (changes := edits(current)):
            rewritten = (rewritten or Rewritten(text, list(range(len(text))), list(range(1, len(text) + 1)))).replace(changes)
    if rewritten:
        for kind, start, end in plain_spans(rewritten.text):
            low, high = rewritten.starts[start], rewritten.ends[end - 1]
            changed = text[low:high] != rewritten.text[start:end]
            if changed and not any(k == kind and s < high and low < e for k, s, e in plain):
                spans.append(Span(kind, low, high, True))
    known = spans[:]
    for kind, start, end in partly_spelled_spans(rewritten.text if rewritten else text):
        low, high = (rewritten.starts[start], rewritten.ends[end - 1]) if rewritten else (start, end)
        if all(_continues(kind, text[low:s.start], text[s.end:high]) for s in known if s.kind == kind and s.start < high and low < s.end):
            spans.append(Span(kind, low, high, True))
    return sorted(set(spans), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(text: Column) -> Column:
    """Spans of personal data in each whole text; none in a null text."""
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
        return pa.array([[s._asdict() for s in personal_spans(t.as_py() or "")] for t in texts], pa.list_(kind))
    return F.arrow_udf(find, SPAN_TYPE)(text.cast("string"))


def mask_text(text: str) -> str:
    """Put the kind in angle brackets in place of each find; finds that
    overlap are masked together, under the first one's kind."""
    parts, done = [], 0
    for span in personal_spans(text):
        if span.start >= done:
            parts += (text[done:span.start], f"<{span.kind}>")
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_personal_data(text: Column) -> Column:
    """The text with personal data masked; a null text stays null."""
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if (value := t.as_py()) is None else mask_text(value) for t in texts], pa.string())
    return F.arrow_udf(mask, "string")(text.cast("string"))
