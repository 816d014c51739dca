"""Personal data in texts replaced by keyed pseudonyms of the same format.

A number keeps its length and punctuation, a card number its check digit's validity, a date stays a date. The digits go
through a Feistel network under a secret key, which is a permutation: equal values get equal pseudonyms in every
document, different values different ones, and whoever has the key can turn them back.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, datetime, timedelta
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from math import isqrt
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # dates are permuted within 1900 to 2099

_ANY = re.compile(
    # Marks of Indic and Thai vowels are part of names, though no letters to Python.
    r"(?P<email>(?<![\w.+-])[\w.+\-̀-ͯऀ-෿ั-๎]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?)\b)"
    r"|(?P<secret>\b[0-9A-Fa-f]{32,64}\b|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36,}|sk-\w{20,})\b)"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4})(?![./-]?\d))"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]))"
    r"|(?P<ipv6>(?<![\w:])(?:[23][0-9A-Fa-f]{3}|[Ff][CDEcde][0-9A-Fa-f]{2}):(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d-])[2-6](?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?|\d{2,4}[ .-]\d{3,4}[ .-])\d{4}"
    r"|\+\d{8,15}|\+\d{1,3}[ .-]\d{7,12}|[2-9](?!11)[0-8]\d{8}(?!\.\d))(?![\w-]))")
# How dates are read; a slashed one is month first where it can be.
_DATE_FORMS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d-%m-%Y", "%m/%d/%Y", "%d/%m/%Y")
# Ten digits without punctuation are a phone number if they start with an area code: 2 to 9, 0 to 8, any, but not 211 to 911.
_BARE_PHONE = re.compile(r"[2-9](?!11)[0-8]\d{8}")
_MARK = re.compile(r"(?:AKIA|gh[pousr]_|sk-)?")
# No match starts without one of these, so most texts are left after a quick look.
_HINT = re.compile(r"@|:[0-9A-Fa-f]{0,4}:|\d\D{0,2}\d\D{0,2}\d|[0-9A-Fa-f]{32}|\bAKIA|\bsk-|\bgh[pousr]_")


def _shuffle(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0..size-1, which its inverse undoes: two halves that are added to each other in turns."""
    a = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, a)
        for turn in range(ROUNDS):
            data = f"{kind}:{size}:{turn}:{right}".encode()
            left, right = right, (left + int.from_bytes(blake2b(data, key=key, digest_size=16).digest(), "big")) % a
        value = left * a + right
        if value < size:
            return value


def _unshuffle(value: int, size: int, key: bytes, kind: str) -> int:
    a = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, a)
        for turn in reversed(range(ROUNDS)):
            data = f"{kind}:{size}:{turn}:{left}".encode()
            left, right = (right - int.from_bytes(blake2b(data, key=key, digest_size=16).digest(), "big")) % a, left
        value = left * a + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that card numbers end with."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, characters: str) -> str:
    """Put characters where pattern has letters and digits."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _digits(text: str, key: bytes, kind: str, move: Callable[..., int]) -> str:
    digits = "".join(c for c in text if c.isdigit())
    return _refill(text, f"{move(int(digits), 10 ** len(digits), key, kind):0{len(digits)}d}")


def _phone(text: str, key: bytes, move: Callable[..., int]) -> str:
    """Digits that are a phone number without punctuation stay one, others don't become one, in whatever form they stand."""
    digits = "".join(c for c in text if c.isdigit())
    new, other = digits, _BARE_PHONE.fullmatch(digits) is None
    while True:
        new = _digits(new, key, "phone", move)
        if (_BARE_PHONE.fullmatch(new) is None) == other:
            return _refill(text, new)


def _ssn(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    """Numbers that are given out: no part is all zeros, and the first is neither 666 nor above 899."""
    def given_out(value: str) -> bool:
        area, group, serial = value.split("-")
        return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"

    if not given_out(text):
        return None
    while not given_out(text := _digits(text, key, "ssn", move)):
        pass
    return text


def _card(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    """Numbers with a valid check digit; they keep their first digit, which names the kind of card."""
    digits = "".join(c for c in text if c.isdigit())
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    size = len(digits) - 2
    body = digits[0] + f"{move(int(digits[1:-1]), 10**size, key, f'card{digits[0]}'):0{size}d}"
    return _refill(text, body + luhn_digit(body))


def _iban(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    """Account numbers with valid check digits; they keep their country."""
    def check_digits(account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in account + text[:2] + '00')) % 97:02d}"

    account = text[4:].replace(" ", "")
    if check_digits(account) != text[2:4]:
        return None
    account = _letters(account, key, f"iban{text[:2]}", move)
    return _refill(text, text[:2] + check_digits(account) + account)


def _read_date(text: str) -> tuple[str, date] | None:
    for form in _DATE_FORMS:
        try:
            return form, datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def _day(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    """Dates keep the form they are written in, and one date gets the same pseudonym in nearly all forms."""
    read = _read_date(text)
    if read is None or not 0 <= (offset := (read[1] - FIRST_DAY).days) < DAYS:
        return None
    while True:
        offset = move(offset, DAYS, key, "date")
        new = (FIRST_DAY + timedelta(offset)).strftime(read[0])
        if _read_date(new)[0] == read[0]:  # else a slashed date would read as another one
            return new


def _address(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or text != ".".join(map(str, parts)):
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _long_address(text: str, key: bytes, move: Callable[..., int]) -> str | None:
    """Addresses keep their first group, which says of what sort they are."""
    try:
        IPv6Address(text)
    except ValueError:
        return None
    return text[:4] + _letters(text[4:], key, "ipv6", move)


@lru_cache(1 << 14)
def _like(character: str) -> str:
    """Letters or digits of the same kind and script as one beyond ASCII: those of its block of 256 code points."""
    if not character.isalnum():
        return character
    block, kind = ord(character) & ~255, category(character)
    return "".join(c for c in map(chr, range(max(block, 128), block + 256)) if category(c) == kind)


def _letters(text: str, key: bytes, kind: str, move: Callable[..., int]) -> str:
    """Permute the letters and digits of a text as one number, each character within its own class.

    Texts of hexadecimal digits stay such.
    """
    last = 6 if re.fullmatch("[0-9A-Fa-f:]+", text) else 26
    classes = ("0123456789", "abcdefghijklmnopqrstuvwxyz"[:last], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:last])
    own = [next((s for s in classes if c in s), c if c.isascii() else _like(c)) for c in text]
    value, size, out = 0, 1, []
    for c, among in zip(text, own, strict=True):
        value, size = value * len(among) + among.index(c), size * len(among)
    if size > 1:
        value = move(value, size, key, f"{kind}:{''.join(among[0] for among in own)}")
    for among in reversed(own):
        value, at = divmod(value, len(among))
        out.append(among[at])
    return "".join(reversed(out))


def replace_personal(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """Replace personal data in a text; return it with the number of values of each kind. back undoes it."""
    move, counts = (_unshuffle if back else _shuffle), {}
    validated = {"date": _day, "ip": _address, "ipv6": _long_address, "ssn": _ssn, "card": _card, "iban": _iban, "phone": _phone}

    @lru_cache(1024)
    def pseudonym(kind: str, value: str) -> str | None:
        if kind in validated:
            return validated[kind](value, key, move)
        if kind == "email":
            name, _, host = value.partition("@")
            return f"{_letters(name, key, 'email', move)}@{host}"
        mark = _MARK.match(value)[0]  # says whose token it is
        return mark + _letters(value[len(mark) :], key, kind, move)

    def swap(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0])
        if new is None:
            return match[0]
        counts[match.lastgroup] = counts.get(match.lastgroup, 0) + 1
        return new

    return (_ANY.sub(swap, text) if _HINT.search(text) else text), counts


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in each text: (doc_id, text, n_values, kinds), one row per row of docs.

    Replaced are e-mail addresses (the name before the @, in any script), card numbers of 13 to 19 digits, account numbers
    (IBAN), phone and social security numbers, dates from 1900 to 2099 in digits, IP addresses and access tokens. Cards,
    accounts, dates, addresses and social security numbers are replaced only if they are valid. Ten digits without any
    punctuation count as a phone number if they start with a valid North American area code. n_values counts them and kinds names
    what was found, sorted and comma-joined. The length of a text and
    everything else in it stay too. Null texts stay null, with no values. Only doc_id and text of docs are read.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, {}) if t is None else replace_personal(t, key) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t for t, _ in done], pa.string()), pa.array([sum(c.values()) for _, c in done], pa.int64()),
                 pa.array([",".join(sorted(c)) for _, c in done], pa.string())], ["doc_id", "text", "n_values", "kinds"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        replace, "doc_id long, text string, n_values long, kinds string")


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table without personal data, under a key that is made for this call and not kept."""
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet"), secrets.token_bytes(32))
