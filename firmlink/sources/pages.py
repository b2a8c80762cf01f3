"""Page extraction from the JSON payloads of web archive metadata (WAT) records."""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    try_parse_json,
    when,
)

from firmlink.defaults import DOMAIN_SUBSTRING
from firmlink.functions.text import stripped
from firmlink.operators.sizing import with_pushdown_barrier

PAYLOAD_FIELDS = """Envelope: struct<
    `WARC-Header-Metadata`: struct<`WARC-Target-URI`: string>,
    `Payload-Metadata`: struct<`HTTP-Response-Metadata`: struct<`HTML-Metadata`: struct<
        Head: struct<Title: string, Metas: array<struct<name: string, content: string>>>
    >>>
>"""
_URL_PATH = "Envelope.`WARC-Header-Metadata`.`WARC-Target-URI`"
_HEAD_PATH = "Envelope.`Payload-Metadata`.`HTTP-Response-Metadata`.`HTML-Metadata`.Head"

# Meta tags whose content is used as the page's industry.
INDUSTRY_TAGS = ("description", "industry")

# Randomly generated after the payloads have landed, so it cannot collide with their field names.
_SENTINEL_NAME = f"x{uuid4().hex[:16]}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def is_page_record() -> Column:
    return col("warc_type").eqNullSafe("metadata")


def parse_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``is_parsed`` and, for parsed records, ``url, title, tags``.

    A record is parsed if it describes a page and its payload is a single well-formed JSON object.
    """
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the payload
    # in an array with a sentinel and require exactly one object followed by that sentinel.
    wrapped = concat(
        lit(f'{{"{_SENTINEL_NAME}":['),
        "payload",
        lit(f',{{"{_SENTINEL_NAME}":true}}]}}'),
    )
    schema = f"{_SENTINEL_NAME} array<struct<{PAYLOAD_FIELDS}, {_SENTINEL_NAME}: boolean>>, problem string"
    parsed = from_json(when(is_page_record(), wrapped), schema, _STRICT_JSON)

    page, sentinel = (get(f"_json.{_SENTINEL_NAME}", index) for index in range(2))
    is_single_object = page.isNotNull() & sentinel[_SENTINEL_NAME]
    # A type mismatch is reported as a corrupt record too, but only nulls the affected field.
    is_valid_json = col("_json.problem").isNull() | try_parse_json(wrapped).isNotNull()
    return (
        with_pushdown_barrier(records, "_json", parsed)
        .withColumn("is_parsed", (is_single_object & is_valid_json).eqNullSafe(True))
        .withColumn("_page", when(col("is_parsed"), page))
        .withColumns(
            {
                "url": col(f"_page.{_URL_PATH}"),
                "title": col(f"_page.{_HEAD_PATH}.Title"),
                "tags": col(f"_page.{_HEAD_PATH}.Metas"),
            }
        )
        .drop("payload", "_json", "_page")
    )


def tag_contents(*names: str) -> Column:
    """Return the contents of a parsed page's meta tags whose lowercased name is in ``names``."""
    return F.filter("tags", lambda tag: lower(tag["name"]).isin(*names))["content"]


def first_tag(*names: str) -> Column:
    """Return the first matching tag's stripped content, even if blank, or an empty string if none match."""
    return stripped(get(tag_contents(*names), 0))


def extract_pages(
    records: DataFrame, domain_substring: str = DOMAIN_SUBSTRING
) -> DataFrame:
    """Return pages whose ``url`` contains ``domain_substring``, adding ``company_name`` and ``industry``."""
    candidates = records.filter(is_page_record() & _may_contain(domain_substring))
    return (
        parse_payloads(candidates)
        .filter(col("url").contains(domain_substring))
        .withColumns(
            {"company_name": stripped("title"), "industry": first_tag(*INDUSTRY_TAGS)}
        )
    )


def _may_contain(text: str) -> Column:
    """Prefilter payloads to skip parsing most non-matching pages. JSON may hold ``text`` verbatim or escaped."""
    escape = "\\u" if re.fullmatch(r"[\w.-]*", text) else "\\"
    return col("payload").contains(text) | col("payload").contains(escape)
