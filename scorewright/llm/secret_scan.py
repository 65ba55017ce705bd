"""Secrets found by their form and by randomness tests.

Assignments to secret-like names, access keys and long hexadecimal runs are
secrets by their form. Other long tokens are put to a battery of tests against
"these characters were drawn at random from their encoding's alphabet":
uniformity (chi-squared), runs above and below the middle, and correlation of
neighbours. Those that pass are reported if they are also unlikely to be ordinary
names, with the false reports of each text controlled and weighted by length, as
longer tokens can show more.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scorewright.llm.personal_data import SPANS, Span
from scorewright.llm.texts import with_text_columns

#: In the order in which spans that start together are reported.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of the encodings that are told apart, smallest first.
ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    DIGITS + UPPER,
    DIGITS + UPPER.lower(),
    UPPER + UPPER.lower(),
    DIGITS + UPPER + UPPER.lower(),
    UPPER + UPPER.lower() + DIGITS + "+/",
    UPPER + UPPER.lower() + DIGITS + "-_",
)
_ALPHABET_SETS = tuple(map(frozenset, ALPHABETS))

#: Approximate share of each letter in ordinary English text, in percent.
LETTER_SHARES = {
    "a": 8.2, "b": 1.5, "c": 2.8, "d": 4.3, "e": 12.7, "f": 2.2, "g": 2.0, "h": 6.1, "i": 7.0,
    "j": 0.15, "k": 0.8, "l": 4.0, "m": 2.4, "n": 6.7, "o": 7.5, "p": 1.9, "q": 0.1, "r": 6.0,
    "s": 6.3, "t": 9.1, "u": 2.8, "v": 1.0, "w": 2.4, "x": 0.15, "y": 2.0, "z": 0.07,
}
#: How an ordinary name goes on after a lower-case letter, capital, digit or mark, and how it
#: begins: the chances of each of these four. An assumption about names such as readUserById2.
NAME_STEPS = (
    (0.80, 0.10, 0.04, 0.06),
    (0.65, 0.25, 0.04, 0.06),
    (0.10, 0.10, 0.65, 0.15),
    (0.45, 0.25, 0.25, 0.05),
    (0.55, 0.30, 0.10, 0.05),
)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(symbols: str) -> str | None:
    """The smallest alphabet that has all ``symbols``; None if there is none, or without two of lower case, upper case and digits."""
    seen = set(symbols)
    if len({_kind(c) for c in seen} - {3}) < 2:
        return None
    return next((a for a, s in zip(ALPHABETS, _ALPHABET_SETS, strict=True) if seen <= s), None)


def randomness(token: str) -> float | None:
    """The least of the three tests' p-values, times three; None if the token fits no encoding."""
    symbols = token.rstrip("=")
    alphabet = encoding(symbols)
    if alphabet is None:
        return None
    n, size = len(symbols), len(alphabet)
    chi = sum(c * c for c in Counter(symbols).values()) * size / n - n
    # With few characters per symbol, the exact mean and variance fit better than the chi-squared law.
    uniform = 0.5 * math.erfc((chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n) / math.sqrt(2))

    values = [alphabet.index(c) for c in symbols]
    high = [2 * v >= size for v in values]
    ups = sum(high)
    runs_p = 0.0
    if 0 < ups < n:
        runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
        mean = 1 + 2 * ups * (n - ups) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs_p = _two_sided((runs - mean) / spread)

    middle = sum(values) / n
    off = [v - middle for v in values]
    power = sum(x * x for x in off)
    serial = sum(a * b for a, b in zip(off, off[1:], strict=False)) / power if power else 1.0
    serial_p = _two_sided((serial + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, runs_p, serial_p))


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _name_costs() -> list[dict[str, float]]:
    """Bits of each character of an ordinary name, after each kind of character and (last) at the start."""
    share = {c: f / sum(LETTER_SHARES.values()) for c, f in LETTER_SHARES.items()}
    within = share | {c.upper(): f for c, f in share.items()} | dict.fromkeys(DIGITS, 0.1) | dict.fromkeys("+/-_", 0.25)
    return [{c: -math.log2(steps[_kind(c)] * f) for c, f in within.items()} for steps in NAME_STEPS]


_NAME_COSTS = _name_costs()


def evidence(token: str) -> float:
    """Bits by which a random draw from the token's encoding explains it better than an ordinary name does."""
    symbols = token.rstrip("=")
    alphabet = encoding(symbols)
    if alphabet is None:
        return -math.inf
    before, bits = len(NAME_STEPS) - 1, 0.0
    for c in symbols if any(map(str.islower, symbols)) else symbols.lower():  # names of constants are all capitals
        bits += _NAME_COSTS[before][c]
        before = _kind(c)
    # The encoding was chosen to fit, so it counts as one of all.
    return bits - len(symbols) * math.log2(len(alphabet)) - math.log2(len(ALPHABETS))


def random_tokens(tokens: list[tuple[int, int, str]], rate: float = 0.001, doubt: float = 0.001) -> list[tuple[int, int]]:
    """Spans of the tokens of one text that are random keys.

    The likelihood ratio of :func:`evidence` is an e-value against "an ordinary
    name", so that reporting the k best tokens while the k-th reaches
    n / (k * ``rate``) keeps the expected share of ordinary names among the
    reports below ``rate``, however the tokens depend on each other. Longer tokens
    weigh more. Tokens that a test of :func:`randomness` rejects at ``doubt`` aren't reported.
    """
    tested = [(bits, a, b, token) for a, b, token in tokens if (bits := evidence(token)) > -math.inf]
    if not tested:
        return []
    mean = sum(b - a for _, a, b, _ in tested) / len(tested)
    weighted = sorted(((bits + math.log2((b - a) / mean), a, b, token) for bits, a, b, token in tested), reverse=True)
    needed = math.log2(len(weighted) / rate)
    found = max((k for k, (bits, *_) in enumerate(weighted, 1) if bits >= needed - math.log2(k)), default=0)
    return [(a, b) for _, a, b, token in weighted[:found] if randomness(token) > doubt]


def find_secrets(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` in code points, end exclusive, by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = sorted((a, b) for _, a, b in found)
    tokens, k, reach = [], 0, 0
    for m in _TOKEN.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= m.start():
            tokens.append((m.start(), m.end(), m[0]))
    found += [("random", a, b) for a, b in random_tokens(tokens)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``, the secrets of each whole text, in place of the text.

    A null or empty text has no spans. Rows are independent of each other, so
    repeated rows and null ids need no care; a column named ``spans`` is replaced.
    """

    def describe(text: str) -> tuple[list[dict]]:
        return ([{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text)],)

    return with_text_columns(docs, [T.StructField("spans", SPANS)], describe, text_col)
