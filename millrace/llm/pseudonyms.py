"""Personal data replaced by pseudonyms of the same format.

Numbers, dates, addresses and secrets are found by pattern and, where their format allows it,
validated: card numbers by their check digit, network addresses by range, dates by the calendar.
Each is then replaced by a keyed permutation of all values of its format, built as a Feistel
network. So a pseudonym looks like the original, equal values get equal pseudonyms in every
document, different values stay different, and nothing can be turned back without the key.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import math
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays

_FEISTEL_ROUNDS = 8
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX = "0123456789abcdef"
#: Characters of a bank account number, by country.
_ACCOUNT_LENGTHS = {country: int(length) for length, countries in (x.split(":") for x in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE "
    "31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
#: Values of at most so many bits are permuted as one number, longer ones character by character.
_NUMBER_BITS = 780
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``, different for each ``kind``; ``size`` has 780 bits at most."""
    if size < 2:
        return value
    width = math.isqrt(size - 1) + 1
    while True:  # values of the square beyond size are permuted again
        left, right = divmod(value, width)
        for turn in range(_FEISTEL_ROUNDS):
            text = f"{kind}/{size}/{turn}/{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16 + width.bit_length() // 8).digest())
            left, right = right, (left + mixed) % width
        value = left * width + right
        if value < size:
            return value


def _permute_places(places: np.ndarray, sizes: np.ndarray, key: bytes, kind: str) -> np.ndarray:
    """A keyed permutation of all arrays with ``0 <= places < sizes``, in time that grows with their length.

    Every turn shifts one half of the places by amounts drawn from the other half.
    """
    places, middle = places.copy(), len(places) // 2
    halves = slice(None, middle), slice(middle, None)
    label = f"{kind}/{len(places)}/".encode() + hashlib.blake2b(sizes.astype("u1").tobytes()).digest()
    for turn in range(_FEISTEL_ROUNDS):
        read, changed = halves[turn % 2], halves[1 - turn % 2]
        seed = hashlib.blake2b(label + bytes([turn]) + places[read].astype("u1").tobytes(), key=key).digest()
        shifts = np.frombuffer(hashlib.shake_256(seed).digest(4 * len(places[changed])), "<u4")
        places[changed] = (places[changed] + shifts) % sizes[changed]
    return places


def permute_characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Replaces every character by one of the same alphabet; characters of none stay in place."""
    sets = [next((a for a in alphabets if c in a), "") for c in text]
    if sum(math.log2(len(a)) for a in sets if a) > _NUMBER_BITS:
        places = np.array([a.index(c) for c, a in zip(text, sets, strict=True) if a])
        changed = iter(_permute_places(places, np.array([len(a) for a in sets if a]), key, kind).tolist())
        return "".join(a[next(changed)] if a else c for c, a in zip(text, sets, strict=True))
    value, size = 0, 1
    for c, a in zip(text, sets, strict=True):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value = permute(value, size, key, kind)
    out = []
    for c, a in zip(reversed(text), reversed(sets), strict=True):
        if a:
            value, digit = divmod(value, len(a))
            c = a[digit]
        out.append(c)
    return "".join(reversed(out))


def check_digit(payload: str) -> str:
    """The digit that makes ``payload`` plus itself pass the Luhn test."""
    total = 0
    for i, c in enumerate(reversed(payload)):
        digit = int(c) * (2 if i % 2 == 0 else 1)
        total += digit - 9 if digit > 9 else digit
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = digits[0] + permute_characters(digits[1:-1], key, "card" + digits[0])
    changed = iter(payload + check_digit(payload))
    return re.sub(r"\d", lambda _: next(changed), text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(p != str(int(p)) for p in text.split(".")):
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _date(text: str, key: bytes) -> str | None:
    a, mark, b, _, c = re.split(r"([-/.])", text)
    year_first = len(a) == 4
    year, month, day = (a, b, c) if year_first else (c, b, a)
    month_first = not year_first and mark == "/" and int(b) > 12
    if month_first:
        month, day = day, month
    try:
        at = dt.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= at <= _LAST_DAY:
        return None
    new = dt.date.fromordinal(_FIRST_DAY + permute(at - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
    width = 1 if 1 in (len(month), len(day)) else 2  # 3/4/2024 has no leading zeros
    year, month, day = str(new.year), f"{new.month:0{width}}", f"{new.day:0{width}}"
    return mark.join((year, month, day) if year_first else (month, day, year) if month_first else (day, month, year))


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    kept = country.end() if country else 0
    return text[:kept] + permute_characters(text[kept:], key, "phone")


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = text.split("-")
    if area in ("000", "666") or area >= "900" or group == "00" or serial == "0000":
        return None
    place = int(area) - 1 - (area > "666")  # among the 898 areas in use
    value = permute((place * 99 + int(group) - 1) * 9999 + int(serial) - 1, 898 * 99 * 9999, key, "social")
    value, serial = divmod(value, 9999)
    place, group = divmod(value, 99)
    return f"{place + 1 + (place >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _account(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])
    if int(number) % 97 != 1:
        return None
    body = permute_characters(plain[4:], key, "account" + plain[:2])
    number = "".join(str(int(c, 36)) for c in body + plain[:2] + "00")
    changed = iter(plain[:2] + f"{98 - int(number) % 97:02}" + body)
    return re.sub(r"\S", lambda _: next(changed), text)


def _mail(text: str, key: bytes) -> str | None:
    name, domain = text.rsplit("@", 1)
    return permute_characters(name, key, "mail@" + domain) + "@" + domain


def _secret(text: str, key: bytes) -> str | None:
    alphabets = (_HEX,) if set(text) <= set(_HEX) else _ALPHABETS
    return permute_characters(text, key, "secret", alphabets)


def _readings(kind: str, text: str) -> list[str]:
    """What a found text may be: all of it, or a number at its start that other characters follow.

    A card number ends where a group of digits does, a bank account number where its country's do.
    """
    if kind == "card":
        ends = [m.end() for m in re.finditer(r"\d+", text)]
        return [text[:end] for end in reversed(ends)]
    if kind == "account" and text[:2] in _ACCOUNT_LENGTHS:
        ends = [m.end() for m in re.finditer(r"\S", text)][_ACCOUNT_LENGTHS[text[:2]] - 1:][:1]
        return [*(text[:end] for end in ends), text]
    return [text]


#: What is looked for, in this order at each place; the replaced part is the named group.
_KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    # Only the beginning of a word is tried, so a long word is read once.
    "mail": (r"(?<![\w.%+-])(?:(?![A-Za-z0-9_%+-])[\w.])*+(?P<mail>[A-Za-z0-9_%+-][\w.%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", _mail),
    "access_key": (r"\b(?:AKIA|ASIA)(?P<access_key>[A-Z0-9]{16})\b", _secret),
    "secret": (r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key))\s{0,3}[=:]\s{0,3}[\"']?"
               r"(?P<secret>(?=[A-Za-z0-9+/_.-]{8})[A-Za-z0-9+/_-]+(?:\.+[A-Za-z0-9+/_-]+)*)", _secret),
    "account": (r"\b(?P<account>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b", _account),
    "phone": (r"(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)"
              r"|\(\d{3}\) ?\d{3}[-. ]\d{4}(?!\d)|(?<![\d.-])\d{3}[-.]\d{3}[-.]\d{4}(?![\d-]))", _phone),
    "address": (r"(?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?P<date>\d{4}(?P<s>[-/.])\d{1,2}(?P=s)\d{1,2}|\d{1,2}(?P<t>[-/.])\d{1,2}(?P=t)\d{4})"
             r"(?![./-]?\d)", _date),
    "social": (r"(?<![\d-])(?P<social>\d{3}-\d{2}-\d{4})(?![\d-])", _social),
    "card": (r"(?<![\d])(?P<card>\d(?:[ -]?\d){12,18})(?!\d)", _card),
}
_PATTERN = re.compile("|".join(pattern for pattern, _ in _KINDS.values()))


def pseudonymise_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    parts, found, copied, at = [], {}, 0, 0
    while match := _PATTERN.search(text, at):
        kind = next(k for k in _KINDS if match[k] is not None)
        for value in _readings(kind, match[kind]):
            new = _KINDS[kind][1](value, key)
            if new is not None:
                break
        if new is None:  # not valid for its kind: another kind may begin at the next character
            at = match.start() + 1
            continue
        parts += [text[copied:match.start(kind)], new]
        copied = at = match.start(kind) + len(value)
        found[kind] = found.get(kind, 0) + 1
    return "".join([*parts, text[copied:]]), found


@arrays.frees_memory
def _replace(batches, key: bytes):
    for batch in batches:
        for start in range(0, len(batch), 512):
            rows = batch.slice(start, 512)
            done = [pseudonymise_text(t, key) for t in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array([t for t, _ in done], pa.string()),
                pa.array([list(f.items()) for _, f in done], pa.map_(pa.string(), pa.int32()))],
                names=["doc_id", "text", "replaced"])


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replaces personal data and secrets in every text of ``docs`` (``doc_id``, ``text``).

    Covers mail addresses, phone, card, bank account and social security numbers, network
    addresses, calendar dates, access keys and passwords. Returns ``doc_id``, ``text`` and
    ``replaced`` (how many values of each kind). Texts without such data come back unchanged,
    a NULL text stays NULL. Keep ``key`` (up to 64 bytes) secret and the same for all runs
    whose pseudonyms have to match.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Every kind has a digit, an at sign, an assignment or the mark of an access key.
    suspect = F.coalesce(F.col("text").rlike("[0-9@=:]|A[KS]IA"), F.lit(False))
    changed = texts.filter(suspect).mapInArrow(
        functools.partial(_replace, key=key), "doc_id long, text string, replaced map<string,int>")
    return texts.filter(~suspect).select("doc_id", "text", F.create_map().cast("map<string,int>").alias("replaced")).union(changed)
