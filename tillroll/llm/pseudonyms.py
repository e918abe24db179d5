"""Personal data: replace numbers, dates and names by pseudonyms of the same format.

A value that passes its kind's checks (check digits, calendar, ranges) becomes a whole
number below the count of values of its format. A keyed Feistel network permutes these
numbers; results that fail the checks are permuted again until one passes, which keeps the
mapping one to one. Equal values thus get equal pseudonyms in all documents and spellings,
different values never meet, and only the holder of the key can turn the mapping back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.llm.batches import with_columns
from tillroll.sources.tables import read_table

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = "0123456789abcdef"
_TWO_DIGIT_CODES = frozenset("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())

# Countries by the length of their IBANs. A word that follows an IBAN may look like its next group.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBANS = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_COUNTRIES.items())

# Each kind's pattern; the first that matches at a place wins.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*[\"']?[A-Za-z0-9_/+.-]{6,}",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "hex_key": r"\b[0-9a-f]{32,64}\b",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS}|[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
    "date": r"(?<!\w)(?<![0-9][./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w-])",
    "ip": r"(?<!\w)(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "phone": r"(?<!\w)(?<![0-9][.-])(?:(?:\+1[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|\+1(?:\)?[ .-]?\(?[0-9]){10}|\+[0-9](?:\)?[ .-]?\(?[0-9]){6,14}(?<![ .-][0-9]))(?![\w-])",
    "ssn": r"(?<!\w)(?<![0-9]-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "card": r"(?<!\w)(?<![0-9][.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-])",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Only lines with one of these can hold any of them.
_SIGN = re.compile(r"[0-9@=:]|A[KS]IA")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``."""
    if size < 2:
        return value
    left_size = math.isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def shift(half: int, turn: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}:{size}:{turn}:{half}".encode(), key=key, digest_size=32).digest(), "big")

    while True:
        left, right = divmod(value, right_size)
        for turn in range(0, ROUNDS, 2):
            left = (left + shift(right, turn)) % left_size
            right = (right + shift(left, turn + 1)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permute the letters and digits of ``text``, each within its alphabet, among texts that are valid."""
    slots = [(i, next((a for a in alphabets if c in a), "")) for i, c in enumerate(text)]
    slots = [(i, a) for i, a in slots if a]
    size = math.prod(len(a) for _, a in slots)
    value = 0
    for i, a in slots:
        value = value * len(a) + a.index(text[i])
    while True:
        value = rest = permute(value, size, key, kind)
        out = list(text)
        for i, a in reversed(slots):
            rest, c = divmod(rest, len(a))
            out[i] = a[c]
        if valid(new := "".join(out)):
            return new


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def iban_valid(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def phone_valid(digits: str) -> bool:
    """Whether a North American number, without its country code, has a possible area code and exchange."""
    return len(digits) < 10 or (digits[-10] in "23456789" and digits[-7] in "23456789")


def country_code(digits: str) -> str:
    """The country code that an international phone number begins with."""
    return digits[: 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_CODES else 3]


def ssn_valid(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


_CHECKS = {"card": luhn, "iban": iban_valid, "phone": phone_valid, "ssn": ssn_valid}


def _day(year: str, month: str, day: str) -> int | None:
    """The number of a day from 1900 to 2099, or None if there is no such day."""
    try:
        number = dt.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    return number if _FIRST_DAY <= number <= _LAST_DAY else None


def _date(text: str, key: bytes) -> str | None:
    """The date's pseudonym in its own notation.

    Where dots or slashes stand, the day comes before the month, or after it if there is no
    such date else. Days after the 12th get such days again, so that a pseudonym is read in
    the same order as its date.
    """
    sep = text[4] if text[4] == "-" else text[2]
    fields = text.split(sep)
    if len(fields) != 3:
        return None
    for order in ((0, 1, 2),) if sep == "-" else ((2, 1, 0), (2, 0, 1)):
        number = _day(*(fields[i] for i in order))
        if number is not None:
            break
    else:
        return None
    late = dt.date.fromordinal(number).day > 12
    while True:
        number = _FIRST_DAY + permute(number - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date")
        if (dt.date.fromordinal(number).day > 12) == late:
            break
    new = dt.date.fromordinal(number).isoformat().split("-")
    return sep.join(new[order.index(i)] for i in range(3))


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a found value, or None if it fails the checks of its kind."""
    if kind == "date":
        return _date(text, key)
    if kind == "ip":
        octets = [int(x) for x in text.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(octets), "big"), 2**32, key, "ip").to_bytes(4, "big")))
    if kind == "email":
        name, _, host = text.partition("@")
        return f"{permute_text(name.lower(), key, kind)}@{host}"
    if kind == "secret":
        at = re.search(r"[A-Za-z0-9_/+.-]+\Z", text).start()
        value = text[at:]
        return text[:at] + permute_text(value, key, kind, alphabets=(_HEX,) if set(value) <= set(_HEX) else _ALPHABETS)
    if kind == "access_key":
        return text[:4] + permute_text(text[4:], key, kind)
    if kind == "hex_key":
        return permute_text(text, key, kind, alphabets=(_HEX,))
    # Numbers: spaces and signs stay in place, and don't count.
    plain = re.sub(r"[^A-Za-z0-9]", "", text)
    check = _CHECKS[kind]
    code = country_code(plain) if kind == "phone" and text[0] == "+" else ""
    if code not in ("", "1"):
        check = lambda _: True  # other countries' numbers have rules of their own
    if not check(plain[len(code) :]):
        return None
    if code:
        new = code + permute_text(plain[len(code) :], key, kind, check)
    elif kind == "iban":
        new = plain[:2] + permute_text(plain[2:], key, kind, lambda s: check(plain[:2] + s))
    else:
        new = permute_text(plain, key, kind, check)
    chars = iter(new)
    return "".join(next(chars) if c.isalnum() else c for c in text)


def replace_personal_data(text: str, key: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The text with its personal data replaced, and each pseudonym with its kind, in order."""
    found: list[tuple[str, str]] = []

    def value(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0], key)
        if new is None:
            return match[0]
        found.append((match.lastgroup, new))
        return new

    if not _SIGN.search(text):
        return text, found
    return "\n".join(_ANY.sub(value, line) if _SIGN.search(line) else line for line in text.split("\n")), found


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in a text column by pseudonyms under ``key``.

    Adds n_replaced and pseudonyms (kind and pseudonym, in order of the text); columns of
    these names are replaced. A null text stays null with no pseudonyms, and a text without
    personal data stays as it is. Texts are searched whole.
    """
    secret = hashlib.blake2b(key.encode()).digest()
    pair = T.StructType([T.StructField("kind", T.StringType()), T.StructField("pseudonym", T.StringType())])

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        done = [(None, []) if t is None else replace_personal_data(t, secret) for t in batch.column(text).to_pylist()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("pseudonym", pa.string())]))
        return [
            pa.array([t for t, _ in done], pa.string()),
            pa.array([len(f) for _, f in done], pa.int32()),
            pa.array([[{"kind": k, "pseudonym": p} for k, p in f] for _, f in done], kind),
        ]

    return with_columns(docs, [T.StructField(text, T.StringType()), T.StructField("n_replaced", T.IntegerType()), T.StructField("pseudonyms", T.ArrayType(pair))], make)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "tillroll") -> DataFrame:
    """All documents with their personal data replaced; pass a secret ``key`` in production."""
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
