"""Format-preserving pseudonyms for personal data in texts.

Card numbers, account numbers, phone numbers, social security numbers, IP
addresses, dates, e-mail names and access keys are recognised by their form
and validated (check digits, number ranges, the calendar). Each value is the
number of its place among all values of its format, and a keyed Feistel
network permutes these numbers. So a pseudonym has its value's format and
length, different values never share one, and equal values stay linked across documents.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from math import isqrt, prod

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
PIECE = 64  # characters permuted together; longer values go piece by piece
DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()


class Feistel:
    """Keyed permutations of the numbers below any limit."""

    def __init__(self, key: bytes):
        self.key = key

    def permute(self, kind: str, value: int, limit: int) -> int:
        """Another number below ``limit``; values outside are passed through again until they fall inside."""
        left_size = isqrt(limit - 1) + 1
        right_size = -(-limit // left_size)
        width = (left_size.bit_length() + 15) // 8 + 8
        while True:
            left, right = divmod(value, right_size)
            for k in range(ROUNDS):
                half = right if k % 2 == 0 else left
                text = f"{kind}:{limit}:{k}:{half}".encode()
                shift = int.from_bytes(hashlib.shake_128(self.key + text).digest(width), "big")
                if k % 2 == 0:
                    left = (left + shift) % left_size
                else:
                    right = (right + shift) % right_size
            value = left * right_size + right
            if value < limit:
                return value

    def digits(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """Permutes a number whose digits have different bases."""
        number = 0
        for value, size in zip(values, sizes):
            number = number * size + value
        number, out = self.permute(kind, number, prod(sizes)), []
        for size in reversed(sizes):
            number, value = divmod(number, size)
            out.append(value)
        return out[::-1]

    def characters(self, kind: str, text: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """Permutes letters and digits within their alphabets; other characters stay."""
        own = [next((a for a in alphabets if c in a), "") for c in text]
        letters = [k for k, a in enumerate(own) if a]
        out = list(text)
        for first in range(0, len(letters), PIECE):
            at = letters[first:first + PIECE]
            new = self.digits(f"{kind}+{first}" if first else kind, [own[k].index(text[k]) for k in at], [len(own[k]) for k in at])
            for k, value in zip(at, new):
                out[k] = own[k][value]
        return "".join(out)


def luhn(digits: str) -> int:
    """Luhn sum modulo 10 of a number with its check digit."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10


def _fill(pattern: str, characters: str, alphabet: str = DIGITS) -> str:
    """``pattern`` with its characters of the alphabet replaced in order, up to the last given one."""
    rest, out = list(reversed(characters)), []
    for c in pattern:
        if not rest:
            break
        out.append(rest.pop() if c in alphabet else c)
    return "".join(out)


def card(text: str, f: Feistel) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not 13 <= len(digits) <= 19 or luhn(digits) or not digits.strip("0"):
        return None
    body = f.characters("card", digits[:-1])
    return _fill(text, body + str(-luhn(body + "0") % 10))


def iban(text: str, f: Feistel) -> str | None:
    """In one piece or in groups of four. What follows the groups can look like one more, so the longest valid part counts."""
    def remainder(value: str) -> int:
        return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97

    groups = text.split(" ")
    while remainder(value := "".join(groups)) != 1:
        groups.pop()
        if len("".join(groups)) < 15:
            return None
    body = f.characters("iban", value[4:])
    return _fill(text, f"{value[:2]}{98 - remainder(value[:2] + '00' + body):02d}{body}", DIGITS + UPPER)


# Country codes; none is the beginning of another.
COUNTRY = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")


def phone(text: str, f: Feistel) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    country = COUNTRY.match(digits).end() if text[0] == "+" else 0
    return _fill(text, digits[:country] + f.characters("phone", digits[country:]))


def social_security(text: str, f: Feistel) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    area, group, serial = f.digits("ssn", [area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999])
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def address(text: str, f: Feistel) -> str | None:
    parts = text.split(".")
    if any(int(p) > 255 or (len(p) > 1 and p[0] == "0") for p in parts):
        return None
    low, size = (0, 10, 100), (10, 90, 156)
    kinds = [len(p) - 1 for p in parts]
    new = f.digits("ip", [int(p) - low[k] for p, k in zip(parts, kinds)], [size[k] for k in kinds])
    return ".".join(str(v + low[k]) for v, k in zip(new, kinds))


FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def date(text: str, f: Feistel) -> str | None:
    """Year first, day first, or month first where the day shows it, of the years 1900 to 2099."""
    orders = ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[2]}%Y", f"%m{text[2]}%d{text[2]}%Y"]
    for order in orders:
        try:
            day = datetime.datetime.strptime(text, order).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        while True:
            day = FIRST_DAY + f.permute("date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1)
            new = datetime.date.fromordinal(day)
            if order == orders[0] or new.day > 12:  # a pseudonym with the month first must not read as one with the day first
                return new.strftime(order)
    return None


def email(text: str, f: Feistel) -> str | None:
    name, _, domain = text.partition("@")
    return f"{f.characters('email', name)}@{domain}"


def secret(text: str, f: Feistel) -> str | None:
    if text.startswith("AKIA"):
        return "AKIA" + f.characters("key", text[4:], (DIGITS + UPPER,))
    at = max(text.rfind(c) for c in "=:\"' ") + 1
    value = text[at:]
    return text[:at] + f.characters("secret", value, (DIGITS + "abcdef",) if re.fullmatch("[0-9a-f]+", value) else (DIGITS, LOWER, UPPER))


# What each kind of value looks like, in the order of precedence; the function validates a match and gives its pseudonym.
KINDS: dict[str, tuple[str, Callable[[str, Feistel], str | None]]] = {
    "secret": (r"\bAKIA[A-Z0-9]{16}\b|(?i:(?:password|passwd|secret|token|api[_\-]?key)(?:[_\-]?access)?(?:[_\-]?key)?"
               r"[\"']?\s?[=:]\s?[\"']?)[A-Za-z0-9_\-+/]{8,}", secret),
    "email": (r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+", email),
    "iban": (r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", iban),
    "ip": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", address),
    "date": (r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./\-])[0-9]{2}\1[0-9]{4})(?![0-9])", date),
    "ssn": (r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])", social_security),
    "card": (r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ \-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{6}\1[0-9]{4,5}))(?![0-9])", card),
    "phone": (r"(?<![0-9])(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .\-])[0-9]{3}[ .\-][0-9]{4}(?![0-9])"
              r"|(?<![0-9])\+[0-9](?:[ .\-/]?\(?[0-9]\)?){7,14}(?![0-9])", phone),
}
_PATTERNS = [(kind, re.compile(pattern), change) for kind, (pattern, change) in KINDS.items()]
_ANY = re.compile(r"[0-9@]|(?i:passw|secret|token|api[_\-]?key)|AKIA")


def pseudonymise(text: str, feistel: Feistel) -> tuple[str, dict[str, int]]:
    """The text with every validated value replaced, and how many of each kind there were."""
    if not _ANY.search(text):
        return text, {}
    spans: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))
    counts: dict[str, int] = {}
    for kind, pattern, change in _PATTERNS:
        at = 0
        while m := pattern.search(text, at):
            start, at = m.span()
            other = taken.find(1, start, at)
            if other >= 0:  # groups of digits can run on into the next value
                m = pattern.match(text, start, other)
                if not m:
                    continue
            new = change(m[0], feistel)
            if new is None:
                at = start + 1
                continue
            at = start + len(new)
            spans.append((start, at, new))
            taken[start:at] = b"\1" * len(new)
            counts[kind] = counts.get(kind, 0) + 1
    out, at = [], 0
    for start, end, new in sorted(spans):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), counts


def pseudonymised(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, its text with pseudonyms, and found (map of kind to number of values replaced).

    The same key gives the same pseudonyms in every run. A null text stays null; empty texts and texts without such
    values stay as they are. Repeated rows give equal results.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feistel = Feistel(key)
        for batch in batches:
            new = [(None, {}) if t is None else pseudonymise(t, feistel) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t for t, _ in new], pa.string()),
                 pa.array([list(c.items()) for _, c in new], pa.map_(pa.string(), pa.int32()))], names=["id", "text", "found"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {kind}, text string, found map<string,int>")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, and pseudonyms in the text column."""

    @F.pandas_udf("string")
    def changed(texts: pd.Series) -> pd.Series:
        feistel = Feistel(key)
        return texts.map(lambda t: None if t is None else pseudonymise(t, feistel)[0])

    return docs.withColumn(text_col, changed(F.col(text_col)))
