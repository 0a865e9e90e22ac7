"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass the check of their kind are permuted by a keyed Feistel network
within their own format: a card number becomes another card number with a right check digit,
a date another date written the same way. The same value gives the same pseudonym in every
document, so records stay linked, and only the key leads back.

Kinds: payment cards (Luhn check), IBANs (mod 97), US social security numbers, international
phone numbers, IPv4 addresses, dates, the local part of e-mail addresses, and access keys,
tokens and passwords.

Defined results: null texts stay null; texts without personal data stay as they are; digits
that fail every check are left alone; all other columns pass through unchanged.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import re
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

ROUNDS = 8
#: Characters that are permuted as one number; round values have 256 bits, well above half of it.
NUMBER_CHARACTERS = 64
FIRST_DAY = datetime.date(1900, 1, 1)
DAYS = (datetime.date(2100, 1, 1) - FIRST_DAY).days

_DETECT = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))
  | (?P<secret>(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}(?![A-Za-z0-9])
      | (?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?[^\s"']{6,}))
  | (?P<iban>(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))
  | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
  | (?P<iso>(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-]))
  | (?P<dmy>(?<![\d./])\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4}(?![\d/]))
  | (?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}(?!\d))
  | (?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))
""", re.VERBOSE | re.ASCII)
_MAY_HOLD = re.compile(r"[0-9@=:]|AKIA")
_HEX = re.compile(r"[0-9a-f]+")


def pseudonymize(docs: DataFrame, key: str, *, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replacements in column ``replaced``."""
    at = docs.columns.index(text)
    kept = [i for i, name in enumerate(docs.columns) if name != replaced or i == at]
    schema = StructType([*(docs.schema.fields[i] for i in kept), StructField(replaced, IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            done = [names.replace(x) for x in batch.column(at).to_pylist()]
            new = pa.array([x for x, _ in done], pa.string())
            columns = [new if i == at else batch.column(i) for i in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], names=schema.names)

    return docs.mapInArrow(run, schema)


class Pseudonyms:
    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def replace(self, text: str | None) -> tuple[str | None, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not text or not _MAY_HOLD.search(text):
            return text, 0
        count = 0

        def swap(found: re.Match) -> str:
            nonlocal count
            kind = next(k for k in ("email", "secret", "iban", "ip", "iso", "dmy", "ssn", "phone", "card") if found[k] is not None)
            new = getattr(self, kind)(found.group())
            count += new is not None
            return found.group() if new is None else new

        return _DETECT.sub(swap, text), count

    def permute(self, value: int, size: int, kind: str, valid: Callable[[int], bool] = lambda _: True, back: bool = False) -> int:
        """A keyed permutation of 0 .. size - 1, walking on until the result is valid again."""
        a = math.isqrt(max(size - 1, 0)) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(value, b)
            if back:
                for k in reversed(range(ROUNDS)):
                    if k % 2:
                        right = (right - self._round(k, left, kind, size)) % b
                    else:
                        left = (left - self._round(k, right, kind, size)) % a
            else:
                for k in range(ROUNDS):
                    if k % 2:
                        right = (right + self._round(k, left, kind, size)) % b
                    else:
                        left = (left + self._round(k, right, kind, size)) % a
            value = left * b + right
            if value < size and valid(value):
                return value

    def _round(self, k: int, half: int, kind: str, size: int) -> int:
        return int.from_bytes(hmac.digest(self.key, f"{kind}|{size}|{k}|{half}".encode(), "sha256"))

    def permute_places(self, places: Sequence[int], sizes: Sequence[int], kind: str, back: bool = False) -> list[int]:
        """A keyed permutation of long values, given as places in alphabets of these sizes; each half in turn is shifted by a stream from the other."""
        places, middle = list(places), len(places) // 2
        halves = slice(0, middle), slice(middle, None)
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            own, other = halves[k % 2], halves[1 - k % 2]
            seed = self.key + f"{kind}|{k}|{len(places)}|".encode() + bytes(sizes) + bytes(places[other])
            stream = memoryview(hashlib.shake_256(seed).digest(8 * len(places[own]))).cast("Q")
            places[own] = [(x - shift if back else x + shift) % n for x, shift, n in zip(places[own], stream, sizes[own])]
        return places

    def characters(self, value: str, kind: str) -> str:
        """Digits, small and capital letters permuted together, each place within its own class; hexadecimal stays so."""
        alphabets = ("0123456789abcdef",) if _HEX.fullmatch(value.strip("\"'")) else (string.digits, string.ascii_lowercase, string.ascii_uppercase)
        classes = [next((x for x in alphabets if c in x), None) for c in value]
        places = [(own.index(c), len(own)) for c, own in zip(value, classes) if own]
        if len(places) > NUMBER_CHARACTERS:
            new = iter(self.permute_places(*zip(*places), kind))
            return "".join(own[next(new)] if own else c for c, own in zip(value, classes))
        number, size = 0, 1
        for place, n in places:
            number, size = number * n + place, size * n
        number, out = self.permute(number, size, kind), []
        for c, own in zip(reversed(value), reversed(classes)):
            if own:
                number, place = divmod(number, len(own))
                c = own[place]
            out.append(c)
        return "".join(reversed(out))

    def email(self, value: str) -> str:
        return self.characters(value, "email")

    def secret(self, value: str) -> str:
        head = re.match(r"AKIA|\w+\s*[=:]\s*[\"']?", value).end()
        return value[:head] + self.characters(value[head:], "secret")

    def iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        if _mod97(plain[4:] + plain[:4]) != 1:
            return None
        body = self.characters(plain[4:], "iban" + plain[:2])
        return _fill(value, f"{plain[:2]}{98 - _mod97(body + plain[:2] + '00'):02d}{body}")

    def ip(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255 or parts[0] in (0, 127) or parts[0] > 223:
            return None
        number = self.permute(int.from_bytes(bytes(parts)), 1 << 32, "ip", lambda n: n >> 24 not in (0, 127) and n >> 24 < 224)
        return ".".join(map(str, number.to_bytes(4)))

    def _day(self, year: int, month: int, day: int, valid: Callable[[datetime.date], bool] = lambda _: True) -> datetime.date | None:
        try:
            number = (datetime.date(year, month, day) - FIRST_DAY).days
        except ValueError:
            return None
        date_of = lambda n: FIRST_DAY + datetime.timedelta(n)
        return date_of(self.permute(number, DAYS, "date", lambda n: valid(date_of(n)))) if 0 <= number < DAYS else None

    def iso(self, value: str) -> str | None:
        new = self._day(*map(int, value.split("-")))
        return new and new.isoformat()

    def dmy(self, value: str) -> str | None:
        """Dates are permuted among those that are read and written the same way, so no two share a pseudonym.

        A second number above 12 puts the month first; with a single digit in either place, numbers are as long as before.
        """
        mark = "." if "." in value else "/"
        first, second, year = value.split(mark)
        month_first = mark == "/" and int(second) > 12
        padded = len(first) == len(second) == 2
        shape = lambda x: (len(x), x[0] == "0")

        def written(day: datetime.date) -> tuple[str, str]:
            parts = (day.month, day.day) if month_first else (day.day, day.month)
            return tuple(f"{x:02d}" if padded or old[0] == "0" else str(x) for x, old in zip(parts, (first, second)))

        def valid(day: datetime.date) -> bool:
            new = written(day)
            return (not month_first or day.day > 12) and (padded or [*map(shape, new)] == [shape(first), shape(second)])

        new = self._day(int(year), *(map(int, (first, second) if month_first else (second, first))), valid)
        return new and mark.join([*written(new), str(new.year)])

    def ssn(self, value: str) -> str | None:
        number = int(value.replace("-", ""))
        valid = lambda n: n // 10**6 not in (0, 666) and n // 10**6 < 900 and n // 10**4 % 100 and n % 10**4
        return _fill(value, f"{self.permute(number, 10**9, 'ssn', valid):09d}") if valid(number) else None

    def phone(self, value: str) -> str:
        """The country code, up to the first mark or two digits, stays."""
        head = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d\d", value).end()
        digits = re.sub(r"\D", "", value[head:])
        return value[:head] + _fill(value[head:], f"{self.permute(int(digits), 10**len(digits), 'phone'):0{len(digits)}d}")

    def card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if _luhn(digits) or not int(digits):
            return None
        body = f"{self.permute(int(digits[:-1]), 10**(len(digits) - 1), 'card', bool):0{len(digits) - 1}d}"
        return _fill(value, body + str(-_luhn(body + "0") % 10))


def _luhn(digits: str) -> int:
    """0 for a number with a right check digit."""
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10


def _mod97(value: str) -> int:
    return int("".join(str(int(c, 36)) for c in value)) % 97


def _fill(pattern: str, characters: str) -> str:
    """``pattern`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in pattern)
