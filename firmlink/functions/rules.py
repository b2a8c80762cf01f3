"""Validation rules that a raw row must pass to be staged.

A rule set maps rule names to boolean columns. A row passes a rule when its condition is true;
false and null both fail. The rules are shared by staging, quarantine, audit and streaming jobs.
"""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, length, octet_length, when

from firmlink.functions.text import has_text
from firmlink.functions.times import timestamp_literal, written_date
from firmlink.functions.urls import extract_raw_host

Rules = dict[str, Column]

# Registration statuses: active and cancelled.
STATUSES = ("ACT", "CAN")
ABN_DIGITS = 11
POSTCODE_LENGTH = 4
MAX_HOST_LENGTH = 253

# In these patterns, \p{Alnum} matches only ASCII letters and digits.
_HTTP_URL_PATTERN = r"(?is)^https?://[^.]*+\.."
_INVALID_HOST_CHAR_PATTERN = r"(?s)^(?>.*?://)[\p{Alnum}.-]*+(?!/|://|\z)"
_PLAIN_WORDS_PATTERN = r"^[\p{Alnum} -]*+\z"


def url_rules() -> Rules:
    """Return rules requiring an HTTP(S) URL with a non-trailing dot and DNS-valid host length and characters."""
    url = col("url")
    # These rules run on every web row, so only extract the host for the rare long URL.
    is_short = octet_length(url) <= MAX_HOST_LENGTH
    return {
        "is_valid_url": url.rlike(_HTTP_URL_PATTERN),
        "is_url_length_ok": is_short
        | (length(extract_raw_host(url)) <= MAX_HOST_LENGTH),
        "has_allowed_chars": ~url.rlike(_INVALID_HOST_CHAR_PATTERN),
    }


def web_rules() -> Rules:
    """Return rules requiring a valid URL, a company name, and a null or plain-word industry."""
    industry = col("industry")
    return url_rules() | {
        "is_valid_company": has_text("company_name"),
        "is_valid_industry": industry.isNull() | industry.rlike(_PLAIN_WORDS_PATTERN),
    }


def is_business_number(text: Column) -> Column:
    """Check for exactly ``ABN_DIGITS`` ASCII digits with no trailing newline; false for null."""
    return text.isNotNull() & text.rlike(rf"^[0-9]{{{ABN_DIGITS}}}\z")


def register_rules(run_time: datetime) -> Rules:
    """Return rules requiring a valid ABN, name, status, postcode and a start date no later than ``run_time``."""
    has_started = written_date(col("entity_start_date")) <= timestamp_literal(
        run_time
    ).cast("date")
    return {
        "is_valid_abn": is_business_number(col("abn")),
        "is_valid_entity_name": has_text("entity_name"),
        "is_valid_status": col("entity_status").isin(*STATUSES),
        "is_valid_postcode": length("entity_postcode") == POSTCODE_LENGTH,
        "is_valid_start_date": has_started.eqNullSafe(True),
    }


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate that selects rows passing every rule."""
    return reduce(and_, rules.values())


def fails_any_rule(rules: Rules) -> Column:
    """Check whether any rule evaluates to false or null. The result is never null."""
    return ~passes_all_rules(rules).eqNullSafe(True)


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the failed rules, or an empty string for a valid row."""
    return concat_ws(
        ",",
        *(when(~condition.eqNullSafe(True), name) for name, condition in rules.items()),
    )
