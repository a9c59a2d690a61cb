"""Format-preserving pseudonyms for personal data in texts.

Found values are validated first: account numbers by their checksum, addresses by range,
dates by the calendar. What identifies somebody is then read as one number, permuted by a
keyed Feistel network, and written back in the same format. The number does not depend on
how a value is written: dates count as days, phone numbers as the digits after the country
code, e-mail names without regard to case. So one value has one pseudonym in every document,
different values stay different, and whoever holds the key can undo it. Letters stay within
their alphabet. Only permuted values change; the text around them stays as it is.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2s
from ipaddress import AddressValueError, IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
DIGITS = "0123456789"
# Days up to the 12th and later ones are permuted apart: which part of a date is the month then stays as clear as it was.
DAYS = [date.fromordinal(n) for n in range(date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal() + 1)]
DAYS = {late: [d for d in DAYS if (d.day > 12) == late] for late in (False, True)}
# Country calling codes: one or two digits where listed, else three.
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})")

PATTERNS = {
    "email": r"(?<![\w.+\u0300-\u036f-])[\w+-][\w.+\u0300-\u036f-]*@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:\b(?:token|secret|password|api_?key)\b\s*[=:]\s*[\"']?)(?P<secret>[A-Za-z0-9_-]{16,})",
    "address": r"(?<![\w.])(?a:\d{1,3}(?:\.\d{1,3}){3})(?![\d.]*\d)",
    "date": r"(?a:(?<![\d-])(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)(?![\d-])|(?<![\d./])(?P<d2>\d\d)(?P<s>[./])(?P<m2>\d\d)(?P=s)(?P<y2>\d{4})(?![\d/]))",
    "phone": r"(?<!\w)(?a:\+\d{1,3}[ -]?(?:\(0\) ?)?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3})(?!\d)|(?<![\w.+/-])(?a:(?P<trunk>1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?![\w-])",
    "account": r"(?<![\w-])(?a:\d{4}(?:[ -]?\d){9,15})(?![\w-])",
    "identity": r"(?<![\d-])(?a:\d{3}-\d{2}-\d{4})(?![\d-])",
}
FIND = re.compile("|".join(f"(?P<{kind}_>{pattern})" for kind, pattern in PATTERNS.items()))

HINTS = "@=:" + DIGITS  # a text without any of these matches no pattern


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network that walks on until it lands among them."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, -(-half // 8)
    while True:
        left, right = value >> half, value & mask
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            known = left if back else right
            mix = blake2s(known.to_bytes(width, "big"), key=key, salt=bytes([i]), person=size.bit_length().to_bytes(8, "big"), digest_size=min(32, width))
            mix = int.from_bytes(mix.digest(), "big") & mask
            left, right = (right ^ mix, left) if back else (right, left ^ mix)
        value = left << half | right
        if value < size:
            return value


def _block(c: str) -> range:
    """Code points searched for the alphabet of ``c``; Greek and Cyrillic letters of one case spread over more than 128."""
    wide = 256 if c > "\xff" else 128
    return range(ord(c) // wide * wide, (ord(c) // wide + 1) * wide)


def _has_case(c: str) -> bool:
    """Whether ``c`` can change case and back without leaving its alphabet."""
    low, up = c.lower(), c.upper()
    return low != up and c in (low, up) and len(low) == len(up) == 1 and (up.lower(), low.upper()) == (low, up) and _block(low) == _block(up)


@lru_cache(4096)
def _alphabet(c: str) -> str:
    """Letters or digits that may stand for ``c``: those of its kind and case nearby."""
    kind = lambda x: (unicodedata.category(x), _has_case(x), x == x.lower())
    return "".join(x for x in map(chr, _block(c)) if kind(x) == kind(c)) if c.isalnum() else ""


def _characters(text: str, key: bytes, back: bool) -> str:
    """Permute the letters and digits of ``text`` together; each keeps its place and kind."""
    sets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size, key, back), []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            value, at = divmod(value, len(s))
        out.append(s[at] if s else c)
    return "".join(reversed(out))


def _name(text: str, key: bytes, back: bool) -> str:
    """Permute an e-mail name as if in lower case; capitals then return to their places."""
    raised = [_has_case(c) and c != c.lower() for c in text]
    low = "".join(c.lower() if up else c for c, up in zip(text, raised))
    return "".join(c.upper() if up else c for c, up in zip(_characters(low, key, back), raised))


def _luhn(digits: str) -> int:
    """Sum that a valid account number leaves at 0, modulo 10."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10


def _digits(text: str, key: bytes, back: bool) -> str:
    """Permute the digits of ``text`` as one number, whatever stands between them."""
    new = iter(_characters("".join(c for c in text if c in DIGITS), key, back))
    return "".join(next(new) if c in DIGITS else c for c in text)


def _account(text: str, key: bytes, back: bool) -> str | None:
    """Permute all digits but the last, which makes the checksum right again; numbers without a right one are no accounts."""
    digits = lambda t: "".join(c for c in t if c in DIGITS)
    if _luhn(digits(text)):
        return None
    head = _digits(text[:-1], key, back)
    return head + str(-_luhn(digits(head) + "0") % 10)


def _date(found: re.Match, key: bytes, back: bool) -> str | None:
    """Permute a date; with points or slashes it is read day first, or month first if it only exists that way."""
    year, month, day = (int(found[n] or found[n + "2"]) for n in "ymd")
    form = "%Y-%m-%d" if found["y"] else f"%d{found['s']}%m{found['s']}%Y"
    if found["y2"] and month > 12:
        month, day, form = day, month, f"%m{found['s']}%d{found['s']}%Y"
    try:
        old = date(year, month, day)
    except ValueError:
        return None
    days = DAYS[day > 12]
    if not days[0].year <= year <= days[-1].year:
        return None
    return days[permute(bisect_left(days, old), len(days), key, back)].strftime(form)


def _address(text: str, key: bytes, back: bool) -> str | None:
    try:
        return str(IPv4Address(permute(int(IPv4Address(text)), 1 << 32, key, back)))
    except AddressValueError:
        return None


def _replacement(found: re.Match, kind: str, key: bytes, back: bool) -> str | None:
    """The pseudonym of a match, or None when it is not valid as what it looks like."""
    text = found[0]
    if kind == "date":
        return _date(found, key, back)
    if kind == "address":
        return _address(text, key, back)
    if kind == "account":
        return _account(text, key, back)
    if kind == "email":
        name, domain = text.split("@")
        return f"{_name(name, key, back)}@{domain}"
    if kind == "secret":
        start = found.start("secret") - found.start()
        return text[:start] + _characters(text[start:], key, back)
    if kind == "phone":
        country = COUNTRY.match(text)
        start = country.end() if country else len(found["trunk"] or "")
        trunk = re.compile(r"[ -]?\(0\)").match(text, start)
        start = trunk.end() if trunk else start
        return text[:start] + _digits(text[start:], key, back)
    return _digits(text, key, back)


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and how many values of each kind were replaced; ``back`` restores the originals."""
    counts: dict[str, int] = {}

    def swap(found: re.Match) -> str:
        kind = next(k for k in PATTERNS if found[f"{k}_"] is not None)
        new = _replacement(found, kind, blake2s(kind.encode(), key=key).digest(), back)
        if new is None or new == found[0]:
            return found[0]
        counts[kind] = counts.get(kind, 0) + 1
        return new

    return (FIND.sub(swap, text) if any(c in text for c in HINTS) else text), counts


def pseudonymise_texts(docs: DataFrame, key: str) -> DataFrame:
    """``(doc_id, text, n_replaced, kinds)`` for every row of ``docs``, with whole texts.

    ``kinds`` counts the replaced values of each kind. A NULL text stays NULL; a text
    without personal data is returned as it is. Repeated rows give repeated results;
    other columns are ignored. ``key`` has at most 32 bytes and decides all pseudonyms.
    """
    secret = key.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, {}) if t is None else pseudonymise(t, secret) for t in batch.column(1).to_pylist()]
            kinds = pa.array([list(c.items()) for _, c in found], pa.map_(pa.string(), pa.int32()))
            total = pa.array([sum(c.values()) for _, c in found], pa.int32())
            yield pa.record_batch([batch.column(0), pa.array([t for t, _ in found], pa.string()), total, kinds], ["doc_id", "text", "n_replaced", "kinds"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string, n_replaced int, kinds map<string,int>")
