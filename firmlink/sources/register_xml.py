"""Parse the register's XML business records using Spark's XML parser and an explicit schema."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    from_xml,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from firmlink.functions.text import stripped
from firmlink.operators.sizing import with_pushdown_barrier
from firmlink.schemas import REGISTER_FIELDS

RECORD_TAG = "ABR"


class FieldLocator(NamedTuple):
    """A value in the first element at ``path``: its text, an attribute, or its first ``child``'s text."""

    path: str
    attribute: str | None = None
    child: str | None = None


_ADDRESS_PATH = "MainEntity/BusinessAddress/AddressDetails"

# Maps each raw column to its location in a record. The register does not publish street addresses.
FIELD_LOCATORS = {
    "abn": FieldLocator("ABN"),
    "entity_name": FieldLocator("MainEntity/NonIndividualName/NonIndividualNameText"),
    "entity_type": FieldLocator("EntityType/EntityTypeText"),
    "entity_status": FieldLocator("ABN", attribute="status"),
    "entity_postcode": FieldLocator(_ADDRESS_PATH, child="Postcode"),
    "entity_state": FieldLocator(_ADDRESS_PATH, child="State"),
    "entity_start_date": FieldLocator("ABN", attribute="ABNStatusFromDate"),
}
_OTHER_NAMES_PATH = "OtherEntity/NonIndividualName/NonIndividualNameText"

# Declare every element as an array, because Spark keeps only the last occurrence of a repeated struct.
_TEXT_SCHEMA = "array<struct<_VALUE: string>>"
_NAMES_SCHEMA = (
    f"NonIndividualName: array<struct<NonIndividualNameText: {_TEXT_SCHEMA}>>"
)
RECORD_SCHEMA = f"""struct<
    ABN: array<struct<_VALUE: string, _status: string, _ABNStatusFromDate: string>>,
    EntityType: array<struct<EntityTypeText: {_TEXT_SCHEMA}>>,
    MainEntity: array<struct<
        {_NAMES_SCHEMA},
        BusinessAddress: array<struct<
            AddressDetails: array<struct<State: {_TEXT_SCHEMA}, Postcode: {_TEXT_SCHEMA}>>
        >>
    >>,
    OtherEntity: array<struct<{_NAMES_SCHEMA}>>
>"""

# XML comments and processing instructions (PIs), which may appear in the middle of a value.
_COMMENT_OR_PI_PATTERN = r"(?><!--.*?-->|<\?.*?\?>)"
_CDATA_COMMENT_OR_PI_PATTERN = rf"(?s)(<!\[CDATA\[.*?]]>)|{_COMMENT_OR_PI_PATTERN}"

# The XML prolog, which is invalid inside an element. Group 1 captures comments and PIs before the DOCTYPE.
_PROLOG_PATTERN = (
    r"(?s)\A\x{FEFF}?(?:<\?xml\s[^>]*>)?"
    rf"(?:((?:\s|{_COMMENT_OR_PI_PATTERN})*+)<!DOCTYPE\s[^\[>]*+(?:\[.*?]\s*)?>)?"
)

# The tag name is generated randomly after the records have landed, so no record can close the wrapper.
_WRAPPER_TAG = f"x{uuid4().hex[:16]}"


def parse_register_xml(records_df: DataFrame) -> DataFrame:
    """Parse ``xml_text`` and add ``is_well_formed``, the raw register columns and ``other_names``.

    The parsed values are undefined unless the record is a single well-formed element.
    """
    xml_text = col("xml_text")
    body = when(xml_text.startswith(f"<{RECORD_TAG}"), xml_text).otherwise(
        regexp_replace(xml_text, _PROLOG_PATTERN, "$1")
    )
    is_clean_parse = coalesce("_xml._VALUE", "_xml.stray", "_xml.problem").isNull()
    is_well_formed = ((size(f"_xml.{RECORD_TAG}") == 1) & is_clean_parse).eqNullSafe(
        True
    )
    validated_df = with_pushdown_barrier(
        records_df, "_xml", _parse_wrapped_xml(body)
    ).withColumn("is_well_formed", is_well_formed)

    # Spark keeps only the last part of a value split by a comment or PI. Strip them and reparse these rare records.
    needs_reparse = col("is_well_formed") & (
        body.contains("<!--") | body.contains("<?")
    )
    parsed_xml = when(
        needs_reparse,
        _parse_wrapped_xml(regexp_replace(body, _CDATA_COMMENT_OR_PI_PATTERN, "$1")),
    ).otherwise(col("_xml"))
    parsed_df = with_pushdown_barrier(
        validated_df, "_record", get(parsed_xml[RECORD_TAG], 0)
    )
    return parsed_df.withColumns(_extract_columns(col("_record"))).drop(
        "_xml", "_record"
    )


def read_register_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read all records in the ``.xml`` files under ``path`` as raw columns plus ``is_well_formed``."""
    records_df = (
        spark.read.schema(StructType.fromDDL(RECORD_SCHEMA).add("problem", "string"))
        .options(
            pathGlobFilter="*.xml",
            recursiveFileLookup=True,
            columnNameOfCorruptRecord="problem",
        )
        .xml(path, rowTag=RECORD_TAG)
    )
    columns = _extract_columns(struct("*"))
    fields = (columns[name].alias(name) for name in REGISTER_FIELDS)
    return records_df.select(*fields, col("problem").isNull().alias("is_well_formed"))


def _parse_wrapped_xml(body: Column) -> Column:
    """Parse ``body`` in a wrapper element to expose its root tag and trailing content, which Spark does not check."""
    return from_xml(
        concat(lit(f"<{_WRAPPER_TAG}>"), body, lit(f"</{_WRAPPER_TAG}>")),
        f"{RECORD_TAG} array<{RECORD_SCHEMA}>, _VALUE string, stray string, problem string",
        {"columnNameOfCorruptRecord": "problem", "wildcardColName": "stray"},
    )


def _extract_columns(record: Column) -> dict[str, Column]:
    fields = {
        name: (
            stripped(_extract_value(record, FIELD_LOCATORS[name]))
            if name in FIELD_LOCATORS
            else lit("")
        )
        for name in REGISTER_FIELDS
    }
    return fields | {"other_names": _find_elements(record, _OTHER_NAMES_PATH)["_VALUE"]}


def _find_elements(record: Column, path: str) -> Column:
    """Return all elements at ``path``, in document order."""
    first_tag, *nested_tags = path.split("/")
    elements = record[first_tag]
    for tag in nested_tags:
        elements = flatten(array_compact(elements[tag]))
    return elements


def _extract_value(record: Column, locator: FieldLocator) -> Column:
    element = get(_find_elements(record, locator.path), 0)
    if locator.child:
        element = get(element[locator.child], 0)
    return element[f"_{locator.attribute}" if locator.attribute else "_VALUE"]
