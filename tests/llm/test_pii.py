"""Tests that pseudonyms are valid, consistent and reversible. All personal data is synthetic."""

import re
from datetime import datetime
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmlink.llm.documents import read_corpus
from firmlink.llm.feistel import FeistelCipher
from firmlink.llm.pii import pseudonymise, replace_pii
from firmlink.llm.queries import PSEUDONYM_SECRET_CONFIG_KEY, pii_pseudonyms
from tests.comparing import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents

# Dummy key for tests only.
KEY = b"open sesame"
FORWARD = FeistelCipher(KEY)
BACKWARD = FeistelCipher(KEY, inverse=True)

VALID = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "social_security",
    "+1 (017) 555-7713": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "Jo.Doe+7@mail.example.com": "email",
}
INVALID = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "GB83WEST12345698765432",
    "666-05-1120",
    "192.0.2.256",
    "1.2.3.4.5",
    "2001:db8:1:2",
    "2001::db8::1",
    "2024:10:15:30",
    "face::add",
    "1983-02-29",
    "13/13/2001",
    "Feb 30, 2001",
    "10.1.2.2019",
    "6.1.2019.4",
    "Version 2.0 of 2019, 1,000,000 sold, +5 @home",
]


def pseudonymize(value: str, cipher: FeistelCipher = FORWARD) -> str:
    return replace_pii(value, cipher)[0]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_feistel_cipher_is_invertible_permutation(size):
    ciphertexts = [FORWARD.number(value, size, "t") for value in range(size)]
    assert (
        sorted(ciphertexts)
        == [BACKWARD.number(value, size, "t") for value in ciphertexts]
        == list(range(size))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    first=st.sampled_from([0x2001, 0x3FFF, 0xFD00, 0xFE80]),
    groups=st.lists(st.just(0) | st.integers(0, 0xFFFF), min_size=5, max_size=5),
)
def test_ipv6_pseudonym_is_consistent_across_notations(first, groups):
    address = IPv6Address(
        ":".join(f"{group:x}" for group in [first, 0xDB8, *groups, 0xBEEF])
    )
    notations = [address.compressed, address.exploded, address.compressed.upper()]
    pseudonyms = [pseudonymize(f"[{notation}]:443")[1:-5] for notation in notations]
    (masked,) = set(map(IPv6Address, pseudonyms))
    assert masked != address and pseudonyms == [
        masked.compressed,
        masked.exploded,
        masked.compressed.upper(),
    ]
    assert [pseudonymize(value, BACKWARD) for value in pseudonyms] == notations


@pytest.mark.parametrize("value", VALID)
def test_pseudonym_is_valid_and_preserves_format(value):
    text, spans = replace_pii(f"é ({value}).", FORWARD)
    assert spans == [(VALID[value], 3, 3 + len(value))]
    assert value not in text and shape(text) == shape(f"é ({value}).")
    assert replace_pii(text, BACKWARD) == (f"é ({value}).", spans)
    assert pseudonymize(value, FeistelCipher(b"another key")) != pseudonymize(value)


@pytest.mark.parametrize("value", INVALID)
def test_invalid_values_are_unchanged(value):
    assert replace_pii(value, FORWARD) == (value, [])


@pytest.mark.parametrize(
    "spellings",
    [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (202) 555-0143", "202.555.0143", "+12025550143"),
        ("joanna.doe@a.example", "JOANNA.DOE@A.EXAMPLE"),
    ],
)
def test_pseudonym_is_consistent_across_formats(spellings):
    assert (
        len(
            {
                re.sub(r"\W|@.*", "", pseudonymize(value).lower())[-10:]
                for value in spellings
            }
        )
        == 1
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.dates(datetime(1900, 1, 1).date(), datetime(2099, 12, 31).date()))
def test_date_pseudonym_is_consistent_across_formats(day):
    formatted = {fmt: day.strftime(fmt) for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y")}
    formatted |= {
        "%B %d, %Y": f"{day:%B} {day.day}, {day.year}",
        "%d %B %Y": f"{day.day} {day:%B %Y}",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize(text), fmt)
                for fmt, text in formatted.items()
            }
        )
        == 1
    )
    text = " and ".join(formatted.values())
    assert pseudonymize(pseudonymize(text), BACKWARD) == text


@pytest.mark.parametrize("following", ["BIC", "2024", "BANK OF", "I"])
def test_iban_with_full_groups_excludes_following_word(following):
    iban = "ES91 2100 0418 4502 0005 1332"
    text, spans = replace_pii(f"{iban} {following}", FORWARD)
    assert (text, spans) == (
        f"{pseudonymize(iban)} {following}",
        [("iban", 0, len(iban))],
    )
    assert pseudonymize(text, BACKWARD) == f"{iban} {following}"


@settings(max_examples=200, deadline=None, database=None)
@given(st.dates(datetime(1900, 1, 1).date(), datetime(2099, 12, 31).date()))
def test_short_date_pseudonyms_are_consistent_and_reversible(day):
    formatted = {
        "%m/%d/%Y": f"{day.month}/{day.day}/{day.year}",
        "%d.%m.%Y": f"{day.day}.{day.month}.{day.year}",
        "%b. %d, %Y": f"{day:%b}. {day.day}, {day.year}",
        "%d-%b-%Y": f"{day:%d-%b-%Y}".upper(),
        "%B %d %Y": f"{day:%B} {day.day}th {day.year}",
    }
    for fmt, text in formatted.items():
        masked, restored = (
            datetime.strptime(re.sub(r"(?<=\d)[a-z]{2}", "", date_text), fmt).date()
            for date_text in (
                pseudonymize(text),
                pseudonymize(pseudonymize(text), BACKWARD),
            )
        )
        assert (masked.isoformat(), restored) == (pseudonymize(day.isoformat()), day)


def test_preserves_edge_case_rows_and_finds_pii_at_any_offset(spark):
    rows = [(1, f"{LONG_TEXT} 🌿 May 1, 1990 at 192.0.2.17"), (None, "192.0.2.17")]
    *edge_cases, long, null_id = pseudonymise(
        documents(spark, EDGE_CASE_ROWS + rows), KEY
    ).collect()
    assert [tuple(row) for row in edge_cases] == [
        (*row, 0, []) for row in EDGE_CASE_ROWS
    ]
    assert [long.text[span.start : span.end] for span in long.spans] == [
        pseudonymize("May 1, 1990"),
        null_id.text,
    ]


def test_corpus_round_trips_with_same_key(spark, medium_tables):
    session = spark.newSession()
    session.conf.set(PSEUDONYM_SECRET_CONFIG_KEY, KEY.decode())
    original = read_corpus(session, medium_tables).select("doc_id", "text")
    masked = pii_pseudonyms(session, medium_tables)
    assert (
        masked.select("doc_id", "text").exceptAll(original).count()
        == masked.filter("n_replaced > 0").count()
        > 0
    )
    assert_same_rows(
        pseudonymise(masked, KEY, restore=True).select("doc_id", "text"), original
    )


def test_warns_when_secret_is_missing(spark, small_tables):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        pii_pseudonyms(spark, small_tables)
