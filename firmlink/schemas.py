"""Explicit schemas for the source tables. The library never infers a schema."""

# Maps each source name used in reports to its raw table.
RAW_TABLES = {"web": "web_companies", "register": "register_entities"}

# Maps each raw table to the model that holds a copy of it.
RAW_MODELS = {"web_companies": "raw_web", "register_entities": "raw_register"}

WEB_FIELDS = ("url", "company_name", "industry")

REGISTER_FIELDS = (
    "abn",
    "entity_name",
    "entity_type",
    "entity_status",
    "entity_address",
    "entity_postcode",
    "entity_state",
    "entity_start_date",
)


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that declares all ``columns`` as strings."""
    return ", ".join(f"{name} string" for name in columns)


SOURCE_SCHEMAS = {
    "web_companies": f"{build_string_schema(WEB_FIELDS)}, ingested_at timestamp_ntz",
    "register_entities": f"{build_string_schema(REGISTER_FIELDS)}, ingested_at timestamp_ntz",
    "entity_types": "type_name string",
    "crawl_listings": "listing_id bigint, fetched_at timestamp_ntz, listing_text string",
    "path_lists": "list_id bigint, crawl_id string, file_bytes binary",
    "wat_files": "wat_path string, landed_at timestamp_ntz, file_bytes binary",
    "wat_records": (
        "wat_path string, record_no bigint, warc_type string, payload string,"
        " landed_at timestamp_ntz"
    ),
    "register_archives": "archive_name string, landed_at timestamp_ntz, file_bytes binary",
    "register_records": (
        "record_id bigint, file_name string, xml_text string, landed_at timestamp_ntz"
    ),
    "register_documents": (
        "document_id bigint, block_no bigint, landed_at timestamp_ntz, block_bytes binary"
    ),
    "match_reviews": (
        "review_id bigint, abn string, entity_name string, url string, company_name string,"
        " is_match boolean, reviewed_at timestamp_ntz"
    ),
}
