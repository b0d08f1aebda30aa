"""Tests for PII pseudonymisation. All numbers, addresses and secrets are synthetic."""

from __future__ import annotations

import ipaddress
import random
import re
from datetime import datetime

import pytest

from flightmart.llm.corpus import read_table
from flightmart.llm.pseudonyms import Feistel, pseudonymise, restore
from flightmart.llm.queries import PSEUDONYM_SECRET, pseudonymised_documents
from tests.compare import assert_rows_equal
from tests.llm import samples

SECRET = b"a secret made up for the tests"

PII_VALUES = {
    "card": ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"],
    "iban": [
        "GB82WEST12345698765432",
        "GB82 WEST 1234 5698 7654 32",
        "DE89370400440532013000",
    ],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "ssn": ["123-45-6789"],
    "ip_address": ["192.0.2.17", "203.0.113.255"],
    "date": ["1984-02-29", "02/29/1984", "29.02.1984"],
    "email": ["Jo.Doe+42@mail.example.com", "jo.doe+42@MAIL.example.com"],
}
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "666-45-6789",
        "123-00-6789",
        "256.1.1.1",
        "1.02.3.4",
        "1.2.3.4.5",
    ),
    *(
        "1983-02-29",
        "13/01/2020",
        "1850-01-01",
        "x4111111111111111",
        "0.4111111111111111",
        "Version 2.0.",
    ),
    *("a@b", "12345"),
]


def pseudonymise_texts(spark, texts: list[str], secret: bytes = SECRET) -> list:
    docs = samples.documents(spark, enumerate(texts)).repartition(3)
    return pseudonymise(docs, secret).orderBy("doc_id").collect()


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def shape(text: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    values = [
        (kind, value) for kind, examples in PII_VALUES.items() for value in examples
    ]
    pseudonyms_by_kind = {kind: [] for kind in PII_VALUES}
    for (kind, value), row in zip(
        values,
        pseudonymise_texts(
            spark, [f"Sée {value}, and ({value})." for _, value in values]
        ),
    ):
        first, second = (
            row.text[span.start : span.end]
            for span in row.pii_spans
            if span.kind == kind
        )
        assert row.text == f"Sée {first}, and ({second})."
        assert first == second != value and shape(first) == shape(value)
        pseudonyms_by_kind[kind].append(first)
    return pseudonyms_by_kind


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    for card in pseudonyms["card"]:
        reversed_digits = extract_digits(card)[::-1]
        assert (
            sum(
                map(
                    int,
                    reversed_digits[::2]
                    + "".join(str(2 * int(digit)) for digit in reversed_digits[1::2]),
                )
            )
            % 10
            == 0
        )
    for iban in (iban.replace(" ", "") for iban in pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(ipaddress.IPv4Address(address) for address in pseudonyms["ip_address"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", pseudonyms["ssn"][0]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert extract_digits(pseudonyms["card"][0]) == extract_digits(
        pseudonyms["card"][1]
    )
    assert extract_digits(pseudonyms["iban"][0]) == extract_digits(
        pseudonyms["iban"][1]
    )
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert (
        len(
            set(
                map(
                    datetime.strptime,
                    pseudonyms["date"],
                    ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"],
                )
            )
        )
        == 1
    )
    assert len({email.lower() for email in pseudonyms["email"]}) == 1


def test_dates_are_zero_padded_and_time_suffix_is_preserved(spark, pseudonyms):
    (row,) = pseudonymise_texts(spark, ["2/29/1984 1984-02-29T10:30"])
    assert row.text == f"{pseudonyms['date'][1]} {pseudonyms['date'][0]}T10:30"
    assert row.pii_spans == [("date", 0, 10), ("date", 11, 21)]


def test_month_name_and_numeric_dates_map_to_same_date(spark, pseudonyms):
    template = (
        "Born %d %B %Y (%B %d, %Y; %Y/%m/%d), not 30 February 1984 or in May 1984."
    )
    original = datetime(1984, 2, 29).strftime(template)
    pseudonymised_df = pseudonymise(samples.documents(spark, [(1, original)]), SECRET)
    assert pseudonymised_df.first().text == datetime.fromisoformat(
        pseudonyms["date"][0]
    ).strftime(template)
    assert restore(pseudonymised_df, SECRET).first().text == original


def test_values_that_fail_validation_are_unchanged(spark):
    assert [
        (row.text, row.pii_spans) for row in pseudonymise_texts(spark, NON_PII_VALUES)
    ] == [(text, []) for text in NON_PII_VALUES]


def test_pseudonyms_depend_on_secret_and_short_secret_is_rejected(spark, pseudonyms):
    assert (
        pseudonymise_texts(spark, PII_VALUES["card"][:1], SECRET[::-1])[0].text
        != pseudonyms["card"][0]
    )
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymise_texts(spark, [], b"short")


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    ciphertexts = [
        Feistel(SECRET).permute(plaintext, size, "test") for plaintext in range(size)
    ]
    assert sorted(ciphertexts) == [
        Feistel(SECRET, inverse=True).permute(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ]
    assert (
        sum(plaintext == ciphertext for plaintext, ciphertext in enumerate(ciphertexts))
        <= 5
    )


def test_random_and_edge_case_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *sum(PII_VALUES.values(), []),
        *NON_PII_VALUES,
        *" \n,.-/()+@é",
        *"      ",
        "1",
        "22",
        "a" * 70,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=30)), None, None, None)
        for doc_id in range(1000)
    ]
    docs = samples.make_edge_case_documents(
        spark,
        rows
        + samples.make_edge_case_rows()
        + [(None, "192.0.2.1 " * 5000, None, None, None)],
    )
    pseudonymised_df = pseudonymise(docs, SECRET)
    assert pseudonymised_df.filter("size(pii_spans) > 0").count() > 900
    assert_rows_equal(
        restore(pseudonymised_df, SECRET).select("doc_id", "text"),
        docs.select("doc_id", "text"),
    )
    samples.assert_other_columns_preserved(pseudonymised_df, docs, ["pii_spans"])
    assert (
        pseudonymise(samples.make_edge_case_documents(spark, []), SECRET).collect()
        == []
    )


def test_sample_documents_are_pseudonymised_with_session_secret(
    spark, configure, medium_data
):
    with pytest.warns(UserWarning, match="anyone can undo"):
        pseudonymised_documents(spark, medium_data)
    configure({PSEUDONYM_SECRET: SECRET.decode()})
    pseudonymised_df = pseudonymised_documents(spark, medium_data)
    docs = read_table(spark, medium_data, "documents")
    assert (
        pseudonymised_df.filter("n_replaced > 0").count()
        == pseudonymised_df.join(docs, ["doc_id", "text"], "left_anti").count()
        > 10
    )
    assert_rows_equal(
        restore(pseudonymised_df, SECRET).select("doc_id", "text"),
        docs.select("doc_id", "text"),
    )
