"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each kind of value is validated, read as a number below the size of its format, and
permuted there by a keyed Feistel network. The result has the same format and is valid again:
a card number keeps a right check digit, a date stays a date of the calendar. Equal
values get equal pseudonyms in every document, so records stay linked, and whoever has
the key can undo it. Only a card whose pseudonym would run together with a number beside it
gets another one there.

Kinds: payment cards (13 to 19 digits, valid check digit, also with other numbers beside them), telephone numbers with a
three-digit area code (any code after +1 or in brackets, else one that is valid in North America), IPv4 addresses, dates (2026-05-31, 31.05.2026, 5/31/2026) and e-mail addresses, whose name part
is permuted letter for letter. All other text stays as it is. NULL and empty texts stay so.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakaudit.llm.tables import documents_of

_ROUNDS = 10
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900-01-01 to 2099-12-31

VALUES = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))"
    r"|(?<![\w.])(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?![\w]|\.\d)"
    r"|(?<![\w.-])(?P<iso>\d{4}-\d\d-\d\d)(?![\w-])"
    r"|(?<![\w./])(?P<dotted>\d\d?\.\d\d?\.\d{4})(?![\w])"
    r"|(?<![\w./])(?P<slashed>\d\d?/\d\d?/\d{4})(?![\w/])"
    r"|(?<![\w+])(?P<phone>(?:(?:\+?1[ .-]?)?\(\d{3}\) ?|\+1[ .-]?\d{3}[ .-])\d{3}[ .-]\d{4}|(?:1[ .-]?)?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4})(?![\w-])",
    re.ASCII,
)
#: Digits with single blanks or hyphens between them, which may hold cards and short numbers beside them.
DIGIT_RUN = re.compile(r"(?<![\w-])\d(?:[ -]?\d){12,}(?![\w-])", re.ASCII)
_MAY_HOLD = re.compile(r"@|\d[\d ./()-]{6}")


class Permutation:
    """A keyed permutation of 0 to size - 1 for each size and purpose."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def __call__(self, value: int, size: int, purpose: str, undo: bool = False) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:  # a result outside the format goes through again; the format fills a quarter at least
            left, right = value >> half, value & mask
            for step in reversed(range(_ROUNDS)) if undo else range(_ROUNDS):
                if undo:
                    left, right = right ^ self._round(left, step, size, purpose, mask), left
                else:
                    left, right = right, left ^ self._round(right, step, size, purpose, mask)
            value = left << half | right
            if value < size:
                return value

    def _round(self, half: int, step: int, size: int, purpose: str, mask: int) -> int:
        text = f"{purpose}/{size}/{step}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "little") & mask


def _mixed(digits: Iterable[int], bases: Iterable[int]) -> tuple[int, int]:
    value, size = 0, 1
    for digit, base in zip(digits, bases):
        value, size = value * base + digit, size * base
    return value, size


def _digits(value: int, bases: list[int]) -> list[int]:
    out = []
    for base in reversed(bases):
        value, digit = divmod(value, base)
        out.append(digit)
    return out[::-1]


def _check_digit(digits: str) -> str:
    """The digit that makes the number pass the Luhn test."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def _refill(pattern: str, characters: str) -> str:
    """The pattern with its digits replaced in order; other characters stay."""
    rest = iter(characters)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def _date(text: str, kind: str, change) -> str | None:
    sign = {"iso": "-", "dotted": ".", "slashed": "/"}[kind]
    parts = text.split(sign)
    order = {"iso": (0, 1, 2), "dotted": (2, 1, 0), "slashed": (2, 0, 1)}[kind]
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    new = dt.date.fromordinal(_FIRST_DAY + change(day, _DAYS, "date"))
    padded = all(len(p) > 1 for p in parts)
    written = dict(zip(order, (f"{new.year}", *(f"{x:02d}" if padded else f"{x}" for x in (new.month, new.day)))))
    return sign.join(written[i] for i in range(3))


def pseudonym(text: str, kind: str, permute: Permutation, undo: bool = False) -> str | None:
    """The pseudonym of a value in its own format, or None if the value isn't valid."""
    change = lambda value, size, purpose: permute(value, size, purpose, undo)
    if kind in ("iso", "dotted", "slashed"):
        return _date(text, kind, change)
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, _digits(change(*_mixed(parts, [256] * 4), "ip"), [256] * 4)))
    if kind == "email":
        bases = [10 if c.isdigit() else 26 for c in text if c.isalnum()]
        if not bases:
            return None
        values = [int(c) if c.isdigit() else ord(c.lower()) - 97 for c in text if c.isalnum()]
        new = iter(_digits(change(*_mixed(values, bases), "email" + "".join("d" if b == 10 else "a" for b in bases)), bases))
        out = []
        for c in text:
            if not c.isalnum():
                out.append(c)
            elif c.isdigit():
                out.append(str(next(new)))
            else:
                letter = chr(97 + next(new))
                out.append(letter.upper() if c.isupper() else letter)
        return "".join(out)
    digits = "".join(c for c in text if c.isdigit())
    if kind == "phone":
        country, own = digits[:-10], digits[-10:]
        # Area codes and exchanges that begin with 2 to 9 stay so, and those with 0 or 1 too: a number has one pseudonym however it is written.
        bases = [(8 if c > "1" else 2) if i in (0, 3) else 10 for i, c in enumerate(own)]
        values = [int(c) - 2 * (b == 8) for c, b in zip(own, bases)]
        new = [d + 2 * (b == 8) for d, b in zip(_digits(change(*_mixed(values, bases), "phone"), bases), bases)]
        return _refill(text, country + "".join(map(str, new)))
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    bases = [10] * (len(digits) - 2)  # the first digit names the network
    new = digits[0] + "".join(map(str, _digits(change(*_mixed(map(int, digits[1:-1]), bases), "card"), bases)))
    return _refill(text, new + _check_digit(new))


def _card_places(run: str) -> list[tuple[int, int]]:
    """Where a run of digits holds card numbers: the longest parts between separators that pass the Luhn test, the first of equal ones."""
    groups = [m.span() for m in re.finditer(r"[0-9]+", run)]
    parts = []
    for i, (begin, _) in enumerate(groups):
        n = 0
        for a, end in groups[i:]:
            n += end - a
            if n > 19:
                break
            if n > 12:
                parts.append((-n, begin, end))
    found: list[tuple[int, int]] = []
    for _, begin, end in sorted(parts):
        digits = re.sub("[ -]", "", run[begin:end])
        if all(end <= a or b <= begin for a, b in found) and _check_digit(digits[:-1]) == digits[-1]:
            found.append((begin, end))
    return sorted(found)


def _replace_cards(run: str, permute: Permutation, undo: bool) -> tuple[str, int]:
    """The run with all its card numbers replaced, and how many there were."""
    places = _card_places(run)
    while places:
        for begin, end in places:
            run = run[:begin] + pseudonym(run[begin:end], "card", permute, undo) + run[end:]
        if _card_places(run) == places:  # else the new digits would be read as other cards and couldn't be undone
            break
    return run, len(places)


def replace_values(text: str | None, permute: Permutation, undo: bool = False) -> tuple[str | None, int]:
    """The text with every valid value replaced, and how many there were."""
    if not text or not _MAY_HOLD.search(text):
        return text, 0
    count, out, done = 0, [], 0

    def cards(match: re.Match) -> str:
        nonlocal count
        run, n = _replace_cards(match[0], permute, undo)
        count += n
        return run

    for match in VALUES.finditer(text):
        value = pseudonym(match[0], match.lastgroup, permute, undo)
        if value is not None:
            count += 1
            out += [DIGIT_RUN.sub(cards, text[done : match.start()]), value]
            done = match.end()
    return "".join([*out, DIGIT_RUN.sub(cards, text[done:])]), count


def _replacer(key: str):
    def replace(batches):
        permute = Permutation(key)
        for batch in batches:
            pairs = [replace_values(text, permute) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t for t, _ in pairs], pa.string()), pa.array([n for _, n in pairs], pa.int64())], names=["doc_id", "text", "n_values"])

    return replace


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, the whole text with pseudonyms, and how many values were replaced."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_replacer(key), "doc_id long, text string, n_values long")


def secret_key(spark: SparkSession) -> str:
    """The key from the setting ``spark.leakaudit.pseudonymKey`` or the environment variable ``LEAKAUDIT_PSEUDONYM_KEY``.

    Without one this fails: whoever knows the key can undo the pseudonyms, so none is built in.
    """
    key = spark.conf.get("spark.leakaudit.pseudonymKey", None) or os.environ.get("LEAKAUDIT_PSEUDONYM_KEY")
    if not key:
        raise ValueError("set spark.leakaudit.pseudonymKey or LEAKAUDIT_PSEUDONYM_KEY to a secret key")
    return key


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal values replaced."""
    return pseudonymize(documents_of(spark, source_dir), secret_key(spark))
