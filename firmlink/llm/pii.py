"""Pseudonymises personally identifiable information (PII) with format-preserving encryption.

Each candidate is first validated by checksum, range or calendar checks. A valid value is then
permuted within the valid values of its format, so its pseudonym passes the same validation. Equal
values map to the same pseudonym in every document regardless of punctuation, and distinct values
never collide. No lookup table or shuffle is needed, and the mapping is reversible with the key.

Each handler takes a candidate and returns its pseudonym, or None if the candidate is invalid.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date
from ipaddress import IPv6Address
from itertools import islice
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from firmlink.llm.blocks import map_texts
from firmlink.llm.documents import sanitized_text
from firmlink.llm.feistel import FeistelCipher

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_SPELLINGS = [
    [case_fn(name[:length]) for name in _MONTHS]
    for length in (None, 3)
    for case_fn in (str.title, str.upper)
]
_MONTH_PATTERN = "|".join(name for names in _MONTH_SPELLINGS for name in names)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Ambiguous dates are parsed month-first with slashes, and day-first with dots or dashes.
_DATE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?P<year>\d{4})([-/])(?P<month>\d\d?)\2(?P<day>\d\d?)",
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
        r"(?P<day>\d\d?)([-./])(?P<month>\d\d?)\2(?P<year>\d{4})",
        r"(?P<month>\d\d?)-(?P<day>\d\d?)-(?P<year>\d{4})",
        rf"(?P<month>{_MONTH_PATTERN})\.? (?P<day>{_DAY_PATTERN}),? (?P<year>\d{{4}})",
        rf"(?P<day>{_DAY_PATTERN})([ -])(?P<month>{_MONTH_PATTERN})\2(?P<year>\d{{4}})",
    )
]

# Countries whose IBANs end in a full four-character group, so the end can only be found by length.
_IBAN_LENGTHS = {
    16: "BE",
    20: "AT BA EE KZ LT LU XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    32: "LC",
}

_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_HEXTETS_BY_WIDTH = {
    0: range(1),
    **{width: range(16 ** (width - 1), 16**width) for width in range(1, 5)},
}


def pseudonymise(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymise payment cards, IBANs, SSNs, phone numbers, IP addresses, dates and email addresses.

    Returns one row per input row with ``doc_id``, the new ``text``, ``n_replaced`` and ``spans``:
    the ``kind``, ``start`` and ``end`` (zero-based code point offsets) of each pseudonym in the new
    text. Set ``restore`` and use the same key to recover the original values. If a date's pseudonym
    fits both the short and long formats, as "May" and 10/11/1988 do, it is restored in the long one.

    Nulls and texts without valid PII are unchanged, and text length is unlimited. Rows are processed
    independently, including duplicates and rows with a null ID. Empty input produces empty output.
    """
    cipher = FeistelCipher(key, inverse=restore)

    def pseudonymise_block(texts: pa.Array) -> tuple:
        candidates = zip(
            texts.to_pylist(), pc.match_substring_regex(texts, "[0-9@:]").to_pylist()
        )
        results = (
            replace_pii(text, cipher) if may_contain_pii else (text, [])
            for text, may_contain_pii in candidates
        )
        return tuple(zip(*results))

    texts = docs.select(
        "doc_id", col("text").isNotNull().alias("has_text"), sanitized_text()
    )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_texts(texts, pseudonymise_block, schema).select(
        "doc_id",
        when(col("has_text"), col("text")).alias("text"),
        size("spans").cast("long").alias("n_replaced"),
        "spans",
    )


def replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and a ``(kind, start, end)`` span for each replacement."""
    parts = []
    spans = []
    last_end = 0
    offset_shift = 0
    for kind, match, pseudonym in _iter_pii_matches(text, cipher):
        parts += [text[last_end : match.start()], pseudonym]
        spans.append(
            (
                kind,
                match.start() + offset_shift,
                match.start() + offset_shift + len(pseudonym),
            )
        )
        last_end = match.end()
        offset_shift = offset_shift + len(pseudonym) - len(match[0])
    return "".join([*parts, text[last_end:]]), spans


def _iter_pii_matches(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[str, re.Match, str]]:
    position = 0
    while candidate := _CANDIDATE_START_PATTERN.search(text, position):
        position = candidate.end()
        for kind, pattern, handler in _PII_HANDLERS:
            if (match := pattern.match(text, candidate.start())) and (
                pseudonym := handler(match[0], cipher)
            ):
                yield kind, match, pseudonym
                position = match.end()
                break


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""
    number = _extract_digits(value)
    if _compute_luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_alphanumeric(
        number[1:-1], cipher, f"card{number[0]}"
    )
    return _restore_format(value, payload + _compute_luhn_check_digit(payload))


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    iban = value.replace(" ", "")
    country, account = iban[:2], iban[4:]
    if (
        not 11 <= len(account) <= 30
        or _compute_iban_check_digits(country, account) != iban[2:4]
    ):
        return None
    account = _permute_alphanumeric(account, cipher, f"iban{country}")
    return _restore_format(
        value, country + _compute_iban_check_digits(country, account) + account, r"\w"
    )


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid(number: Iterable[str]) -> bool:
        return bool(
            re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", "".join(number))
        )

    number = _extract_digits(value)
    return (
        _restore_format(value, cipher.symbols(number, [digits] * 9, "ssn", is_valid))
        if is_valid(number)
        else None
    )


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a phone number, preserving the leading digits of its country code.

    Numbers without a country code are treated as North American.
    """
    number = _extract_digits(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_len = (
        (1 if number[0] in "17" else 2) if value.startswith("+") else len(number) - 10
    )
    return _restore_format(
        value,
        number[:prefix_len]
        + _permute_alphanumeric(
            number[prefix_len:], cipher, f"phone{number[:prefix_len] or 1}"
        ),
    )


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.symbols(octets, alphabets, "ip")))


def _pseudonymise_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise an IPv6 address, preserving the first hextet (address type), zero hextets and leading zeros."""
    try:
        prefix, *groups = IPv6Address(value).exploded.split(":")
    except ValueError:
        return None
    original_hextets = [int(group, 16) for group in groups]
    alphabets = [_HEXTETS_BY_WIDTH[len(group.lstrip("0"))] for group in groups]

    def format_hextets(hextets: list[int]) -> str:
        return prefix + "".join(f"{hextet:x}" for hextet in hextets if hextet)

    # Case can only be recovered from letters, so the pseudonym has letters exactly when the original does.
    def preserves_case(hextets: list[int]) -> bool:
        return (
            format_hextets(hextets).isdigit()
            == format_hextets(original_hextets).isdigit()
        )

    hex_digits = format_hextets(
        cipher.symbols(original_hextets, alphabets, f"ip{prefix}", preserves_case)
    )
    char_iter = iter(hex_digits.upper() if value.isupper() else hex_digits)
    return re.sub(
        r"[^0:][^:]*", lambda match: "".join(islice(char_iter, len(match[0]))), value
    )


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date. Days above 12 map to days above 12, preserving the parsed day/month order."""
    # "May" is both a full name and an abbreviation. A following period or dash marks it as abbreviated.
    spellings = (
        _MONTH_SPELLINGS[::-1] if "." in value or "-" in value else _MONTH_SPELLINGS
    )
    for match in filter(None, (pattern.fullmatch(value) for pattern in _DATE_PATTERNS)):
        month_names = next(
            (names for names in spellings if match["month"] in names), None
        )
        month = (
            month_names.index(match["month"]) + 1
            if month_names
            else int(match["month"])
        )
        try:
            original_date = date(
                int(match["year"]), month, int(_extract_digits(match["day"]))
            )
        except ValueError:
            continue
        if original_date.toordinal() in _DATE_ORDINALS:
            fields = _format_date_fields(
                _permute_date(original_date, cipher), match, month_names
            )
            for name in sorted(fields, key=match.start, reverse=True):
                value = f"{value[: match.start(name)]}{fields[name]}{value[match.end(name) :]}"
            return value
    return None


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise the local part case-insensitively, then restore its casing. The domain is unchanged."""
    local_part, domain = value.split("@")
    permuted = _permute_alphanumeric(
        local_part.lower(), cipher, f"email{domain.lower()}"
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(local_part, permuted)
        )
        + f"@{domain}"
    )


def _permute_date(original_date: date, cipher: FeistelCipher) -> date:
    def preserves_field_order(ordinals: list[int]) -> bool:
        return (date.fromordinal(*ordinals).day > 12) == (original_date.day > 12)

    return date.fromordinal(
        *cipher.symbols(
            [original_date.toordinal()], [_DATE_ORDINALS], "date", preserves_field_order
        )
    )


def _format_date_fields(
    new_date: date, match: re.Match, month_names: list[str] | None
) -> dict[str, str]:
    """Return the year, month and day of ``new_date`` in the same format as the matched date."""
    is_padded = (
        match["day"].startswith("0")
        if month_names
        else len(match["day"]) == len(match["month"]) == 2
    )
    month, day = (
        f"{number:02}" if is_padded else str(number)
        for number in (new_date.month, new_date.day)
    )
    if not match["day"].isdigit():
        day += (
            "th"
            if 4 <= new_date.day <= 20
            else {1: "st", 2: "nd", 3: "rd"}.get(new_date.day % 10, "th")
        )
    return {
        "year": str(new_date.year),
        "month": month_names[new_date.month - 1] if month_names else month,
        "day": day,
    }


def _permute_alphanumeric(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute digits, lowercase and uppercase letters within their classes, leaving other characters unchanged."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next((char_class for char_class in char_classes if char in char_class), char)
        for char in value
    ]
    return "".join(cipher.symbols(value, alphabets, tweak))


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _restore_format(
    template: str, chars: Iterable[str], placeholder_pattern: str = r"\d"
) -> str:
    char_iter = iter(chars)
    return re.sub(placeholder_pattern, lambda _: next(char_iter), template)


def _compute_luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _compute_iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in f'{account}{country}00')) % 97:02}"


# Matches where PII may start, never inside a word or number. Handlers are tried in order at these positions only.
_CANDIDATE_START_PATTERN = re.compile(
    r"\+|\(|\b(?:\d|[A-Z](?=[A-Z]\d|[A-Za-z]{2,8}+\.? \d)|[Ff](?=\w{3}:\S)|\w(?=[\w.%+-]{0,63}+@))",
    re.ASCII,
)
_PII_HANDLERS = [
    (kind, re.compile(pattern, re.ASCII), handler)
    for kind, pattern, handler in (
        (
            "email",
            r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,63}",
            _pseudonymise_email,
        ),
        *(
            (
                "iban",
                rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}\b",
                _pseudonymise_iban,
            )
            for length, countries in _IBAN_LENGTHS.items()
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)\b",
            _pseudonymise_iban,
        ),
        (
            "ip_address",
            r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)",
            _pseudonymise_ipv4,
        ),
        (
            "ip_address",
            r"(?i)(?:[23][\da-f]|f[c-e])[\da-f]{2}(?:::?[\da-f]{1,4}\b){1,7}+(?!\.\d)",
            _pseudonymise_ipv6,
        ),
        (
            "date",
            r"(?:\d{4}[-/]\d\d?[-/]\d\d?|(?<!\d\.)\d\d?[-./]\d\d?[-./]\d{4}(?!\.\d))(?:\b|(?=T\d))",
            _pseudonymise_date,
        ),
        (
            "date",
            rf"(?:(?:{_MONTH_PATTERN})\.? {_DAY_PATTERN},? |{_DAY_PATTERN}[ -](?:{_MONTH_PATTERN})[ -])\d{{4}}\b",
            _pseudonymise_date,
        ),
        (
            "card",
            r"(?<!\d\.)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))\b",
            _pseudonymise_card,
        ),
        ("social_security", r"(?<!\d-)\d{3}-\d\d-\d{4}\b(?!-\d)", _pseudonymise_ssn),
        (
            "phone",
            r"(?<!\d[.-])(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}\b(?![.-]\d)",
            _pseudonymise_phone,
        ),
        ("phone", r"\+1(?:[ .-]?\d){10}\b", _pseudonymise_phone),
        (
            "phone",
            r"\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}\b",
            _pseudonymise_phone,
        ),
    )
]
