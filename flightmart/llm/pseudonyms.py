"""Format-preserving pseudonymisation of PII using a keyed Feistel permutation.

A card number becomes another valid card number, and a date another date. The mapping is
deterministic across documents and runs, is collision-free, and needs no lookup table or shuffle.
Anyone with the secret can reverse it, so this is pseudonymisation, not anonymisation. Names and
postal addresses in free text are not detected.
"""

from __future__ import annotations

import hmac
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from flightmart.llm.steps import unique_column_name
from flightmart.llm.words import map_texts

_FEISTEL_STEPS = 10
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Supported date formats, each mapped to the regex that matches it.
_DATE_LAYOUTS = {
    "%Y-%m-%d": r"\d{4}-\d\d-\d\d",
    "%Y/%m/%d": r"\d{4}/\d\d/\d\d",
    "%m/%d/%Y": r"\d\d?/\d\d?/\d{4}",
    "%d.%m.%Y": r"\d\d?\.\d\d?\.\d{4}",
    "%d %B %Y": rf"\d\d? {_MONTH} \d{{4}}",
    "%B %d, %Y": rf"{_MONTH} \d\d?, \d{{4}}",
}
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def pseudonymise(docs: DataFrame, secret: bytes) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``pii_spans``: the ``kind``, ``start`` and ``end`` of each pseudonym.

    ``kind`` is a key of ``PII_FORMATS``. Values that fail validation, such as a card number with a
    wrong check digit or 30 February, are left unchanged. Separators are preserved and do not affect
    the pseudonym. Only dates can change length: numeric months and days are zero-padded, and an
    English month name may be replaced by another. Spans are zero-based character offsets into the
    rewritten text, with an exclusive end. A null text stays null and has no spans.
    """
    return _rewrite_pii(docs, Feistel(secret))


def restore(docs: DataFrame, secret: bytes) -> DataFrame:
    """Reverse ``pseudonymise`` using the same secret."""
    return _rewrite_pii(docs, Feistel(secret, inverse=True))


class Feistel(NamedTuple):
    """Feistel cipher over any finite domain (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002)."""

    secret: bytes
    inverse: bool = False

    def permute(self, number: int, domain_size: int, tweak: str) -> int:
        """Permute ``number`` within ``range(domain_size)`` by cycle-walking the smallest enclosing square domain."""
        modulus = math.isqrt(domain_size - 1) + 1
        while True:
            halves = list(divmod(number, modulus))
            for round_index in sorted(range(_FEISTEL_STEPS), reverse=self.inverse):
                message = f"{tweak}|{domain_size}|{round_index}|{halves[1 - round_index % 2]}".encode()
                shift = int.from_bytes(
                    hmac.digest(self.secret, message, "sha256"), "big"
                )
                halves[round_index % 2] = (
                    halves[round_index % 2] + (-shift if self.inverse else shift)
                ) % modulus
            if (number := halves[0] * modulus + halves[1]) < domain_size:
                return number

    def permute_parts(
        self, parts: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``parts`` as one mixed-radix number. Raise ValueError if a part is not in its domain."""
        number = 0
        for part, domain in zip(parts, domains):
            number = number * len(domain) + domain.index(part)
        number = self.permute(number, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            number, index = divmod(number, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def permute_digits(self, digits: str, tweak: str) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), tweak)).zfill(
            len(digits)
        )


def _permute_email(value: str, cipher: Feistel) -> str:
    local_part, domain = value.split("@")
    pattern = re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", local_part))
    chars = [char.lower() for char in re.findall("[A-Za-z0-9]", local_part)]
    alphabets = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    replacements = iter(
        cipher.permute_parts(chars, alphabets, f"email {pattern}@{domain}".lower())
    )
    return (
        re.sub(
            "[A-Za-z0-9]",
            lambda m: (
                next(replacements).upper() if m[0].isupper() else next(replacements)
            ),
            local_part,
        )
        + f"@{domain}"
    )


def _permute_iban(value: str, cipher: Feistel) -> str:
    def build_iban(account_digits: str) -> str:
        zeroed_iban = _replace_digits(value, f"00{account_digits}").replace(" ", "")
        remainder = (
            int(
                "".join(
                    str(int(char, 36)) for char in zeroed_iban[4:] + zeroed_iban[:4]
                )
            )
            % 97
        )
        return _replace_digits(value, f"{98 - remainder:02}{account_digits}")

    account = _extract_digits(value)[2:]
    if build_iban(account) != value:
        raise ValueError("wrong check digits")
    return build_iban(cipher.permute_digits(account, f"iban {value[:2]}"))


def _permute_card(value: str, cipher: Feistel) -> str:
    def append_check_digit(payload: str) -> str:
        luhn_sum = sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        return f"{payload}{-luhn_sum % 10}"

    digits = _extract_digits(value)
    if append_check_digit(digits[:-1]) != digits:
        raise ValueError("wrong check digit")
    return _replace_digits(
        value,
        append_check_digit(
            digits[0] + cipher.permute_digits(digits[1:-1], f"card {digits[0]}")
        ),
    )


def _permute_phone(value: str, cipher: Feistel) -> str:
    digits = _extract_digits(value)
    if value.startswith("+") and (digits[0], len(digits)) != ("1", 11):
        return _replace_digits(
            value, digits[:2] + cipher.permute_digits(digits[2:], f"phone {digits[:2]}")
        )
    return _replace_digits(
        value, digits[:-10] + cipher.permute_digits(digits[-10:], "phone 1")
    )


def _permute_ssn(value: str, cipher: Feistel) -> str:
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_parts(list(map(int, value.split("-"))), _SSN_PARTS, "ssn")
    )


def _permute_ip_address(value: str, cipher: Feistel) -> str:
    octets = value.split(".")
    lengths = [len(octet) for octet in octets]
    octet_ranges = [_OCTETS_BY_LENGTH[length] for length in lengths]
    return ".".join(
        map(
            str,
            cipher.permute_parts(list(map(int, octets)), octet_ranges, f"ip {lengths}"),
        )
    )


def _permute_date(value: str, cipher: Feistel) -> str:
    date_format = next(
        fmt for fmt, pattern in _DATE_LAYOUTS.items() if re.fullmatch(pattern, value)
    )
    day_offset = (datetime.strptime(value, date_format).date() - _FIRST_DAY).days
    (day_offset,) = cipher.permute_parts(
        [day_offset], [range((_LAST_DAY - _FIRST_DAY).days + 1)], "date"
    )
    return (_FIRST_DAY + timedelta(day_offset)).strftime(date_format)


# Maps each PII kind to its regex and a function that returns the pseudonym, or raises ValueError for an invalid match.
# No regex depends on specific digit values, so a pseudonym is detected wherever its original was.
PII_FORMATS: dict[str, tuple[str, Callable[[str, Feistel], str]]] = {
    "email": (
        r"(?u:\w[\w.%+-]{0,63})@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    "phone": (
        r"(?:\+\d[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        _permute_phone,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _permute_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ip_address": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    "date": ("|".join(_DATE_LAYOUTS.values()), _permute_date),
}


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _rewrite_pii(docs: DataFrame, cipher: Feistel) -> DataFrame:
    if len(cipher.secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    named_groups = "|".join(
        f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
    )
    # Do not match inside a longer word or dotted number, but allow a time to follow a date.
    pii_regex = re.compile(
        rf"(?<![A-Za-z\d])(?<!\d\.)(?:{named_groups})(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))",
        re.ASCII,
    )

    def rewrite_text(text: str) -> tuple[str, list[tuple]] | None:
        segments = []
        spans = []
        input_offset = 0
        output_offset = 0
        for match in pii_regex.finditer(text):
            try:
                pseudonym = PII_FORMATS[match.lastgroup][1](match[0], cipher)
            except ValueError:
                continue
            start = output_offset + match.start() - input_offset
            segments += [text[input_offset : match.start()], pseudonym]
            input_offset = match.end()
            output_offset = start + len(pseudonym)
            spans.append((match.lastgroup, start, output_offset))
        return ("".join(segments) + text[input_offset:], spans) if spans else None

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        candidates = pc.if_else(
            pc.match_substring_regex(texts, "[0-9@]"), texts, ""
        ).to_pylist()
        return pa.array(
            map(rewrite_text, candidates),
            pa.struct({"text": pa.string(), "spans": pa.list_(span_type)}),
        )

    result_col = unique_column_name(docs, "changed")
    result_type = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return (
        docs.withColumn(result_col, map_texts(rewrite_batch, result_type))
        .withColumn("text", coalesce(col(result_col)["text"], "text"))
        .withColumn("pii_spans", coalesce(col(result_col)["spans"], array()))
        .drop(result_col)
    )
