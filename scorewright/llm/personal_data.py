"""Personal data found by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
the ``://`` of addresses and words that announce an identifier. From each, a
small deterministic parser looks for the bounds of what lies there and checks
it. Parsers consume what they read, so time is linear in the text.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scorewright.llm.texts import with_text_columns

#: In the order in which spans are reported.
KINDS = ("email", "ip", "card", "phone", "account", "profile")
CUES = ("IBAN", "Iban", "iban", "SSN", "ssn", "account", "Account", "acct", "Acct", "passport", "Passport")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ACCOUNT = re.compile(
    r"(?:\x20(?:[Nn]umber|[Nn]o\.?|[Nn]r\.?))?\x20?[:#=]?\x20?(?:([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})|([0-9](?:[\x20-]?[0-9]){5,16}))(?![A-Za-z0-9])"
)
_ADDRESS = re.compile(r"://[^\s<>\"']+")
_PERSON_IN_ADDRESS = re.compile(r"://(?:[^/@\s]+@|[^/]+/(?:~|@|u/|in/|users?/|profile/)[^/?#]+)")

Span = tuple[str, int, int]


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789", *CUES):
        found.add_word(word, word)
    found.make_automaton()
    return found


ANCHORS = _anchors()


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(2 * d - 9 * (d > 4) for d in values[1::2]) % 10


def _valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_personal_data(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` in code points, end exclusive, by kind and then start. Spans of one kind don't overlap."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # per kind, how far the text is consumed

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, anchor in ANCHORS.iter(text):
        if anchor == "@":
            domain = _DOMAIN.match(text, last + 1)
            if domain:
                start = last
                while start > done["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last:
                    take("email", start, domain.end(), True)
        elif anchor == "+":
            if last >= done["phone"] and (m := _PHONE.match(text, last)):
                take("phone", last, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "://":
            start = last - 2
            if start >= done["profile"] and (m := _ADDRESS.match(text, start)):
                while start > done["profile"] and text[start - 1].isascii() and text[start - 1].isalpha():
                    start -= 1
                take("profile", start, m.end(), bool(_PERSON_IN_ADDRESS.match(m[0])))
        elif len(anchor) == 1:  # a digit; the first one of a run is met first
            if last >= done["ip"]:
                m = _DOTTED.match(text, last)
                if m:
                    take("ip", last, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                else:
                    done["ip"] = _DIGITS.match(text, last).end()
            if last >= done["card"] and (m := _CARD.match(text, last)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", last, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        else:
            start = last + 1 - len(anchor)
            if (start == 0 or not text[start - 1].isalnum()) and last >= done["account"] and (m := _ACCOUNT.match(text, last + 1)):
                take("account", m.start(1) if m[1] else m.start(2), m.end(), not m[1] or _valid_iban(m[1]))
    return [span for kind in KINDS for span in found[kind]]


SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the personal data of each whole text, in place of the text.

    A null or empty text has no spans. Rows are independent of each other, so
    repeated rows and null ids need no care; a column named ``spans`` is replaced.
    """

    def describe(text: str) -> tuple[list[dict]]:
        return ([{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(text)],)

    return with_text_columns(docs, [T.StructField("spans", SPANS)], describe, text_col)
