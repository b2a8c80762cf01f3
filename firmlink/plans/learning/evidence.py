"""Features for predicting whether a page belongs to a business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    replace,
    size,
    substring_index,
    when,
)

from firmlink.defaults import MAX_EDITS
from firmlink.functions.text import core_name, normalized, trigrams, unaccented
from firmlink.functions.urls import host, host_label
from firmlink.operators.sizing import make_all_reusable
from firmlink.plans.models.dimensions import BUSINESS_COLUMNS, PAGE_COLUMNS
from firmlink.plans.models.staging import NAME, Stages
from firmlink.plans.reports.coverage import count_pages_and_hosts_per_title

# Matches a location in a description: a state code followed by a postcode.
_STATE_POSTCODE_PATTERN = r"\b[A-Z]{2,3} ([0-9]{4})\b"


def with_comparison_columns(pairs: DataFrame) -> DataFrame:
    """Add the normalized forms of ``entity_name``, ``company_name`` and ``url`` used by the pair features."""
    core_columns = {
        "name_core": core_name(unaccented(col("entity_name"))),
        "title_core": core_name(unaccented(col("company_name"))),
        "host_label": host_label(host("url")),
    }
    derived_columns = {
        "name_letters": replace("name_core", lit(" ")),
        "title_letters": replace("title_core", lit(" ")),
        "first_word": substring_index("name_core", " ", 1),
    }
    # Eliminating null checks keeps the generated feature code small enough for the JVM to compile.
    non_null_columns = {
        name: coalesce(column, lit("")) for name, column in core_columns.items()
    }
    return pairs.withColumns(non_null_columns).withColumns(derived_columns)


def build_pair_features() -> dict[str, Column]:
    """Build flags and similarity ratios from the pair alone. Requires :func:`with_comparison_columns`."""
    distance = levenshtein(
        normalized("entity_name"), normalized("company_name"), MAX_EDITS
    )
    host_has_first_word = _holds("host_label", "first_word")
    name_contains_host = _holds("name_letters", "host_label")
    return {
        "same_name": distance == 0,
        "near_name": distance > 0,
        "same_core_name": col("name_core") == col("title_core"),
        "one_word_name": col("name_core") == col("first_word"),
        "title_has_name": _holds("title_letters", "name_letters"),
        "title_has_first_word": _holds("title_letters", "first_word"),
        "name_share_in_title": _trigram_containment("name_letters", "title_letters"),
        "host_spells_name": name_contains_host,
        "host_has_first_word": host_has_first_word,
        "host_extends_name": _holds("host_label", "name_letters") & ~name_contains_host,
        "host_spells_other_title": _holds("title_letters", "host_label")
        & ~name_contains_host,
        "host_share_in_name": _trigram_containment("host_label", "name_letters"),
        "host_share_in_title": _trigram_containment("host_label", "title_letters"),
        "path_has_first_word": _holds(lower("url"), "first_word")
        & ~host_has_first_word,
    }


def materialize_context_stages(stages: Stages) -> Stages:
    """Materialize the staged columns needed for pair generation and :func:`with_context`."""
    return stages.select(
        [*BUSINESS_COLUMNS, "entity_postcode"], [*PAGE_COLUMNS, "host", "industry"]
    ).stored()


def with_context(pairs: DataFrame, stages: Stages) -> DataFrame:
    """Enrich each pair with title frequencies and a postcode match flag from the staged data.

    ``title_hosts`` and ``title_holders`` count the hosts using the title and the businesses with that name.
    ``same_place`` is true if any description on the host contains the business's postcode; it is
    null if the host has no postcodes or the business's postcode is unknown.

    Both joins match at most one row per pair, so task cost is proportional to input size. Spark
    already splits skewed partitions by size, so the pairs need not be materialized to count keys.
    """
    register, web = stages
    postcode = explode(
        regexp_extract_all("industry", lit(_STATE_POSTCODE_PATTERN))
    ).alias("entity_postcode")
    business_counts = register.groupBy(NAME).agg(count("*").alias("title_holders"))
    host_counts = count_pages_and_hosts_per_title(web).select(
        NAME, col("host_count").alias("title_hosts")
    )
    postcodes = web.select(col("host").alias("_host"), postcode)
    title_counts, postcodes_by_host = make_all_reusable(
        host_counts.join(business_counts, NAME, "full").withColumnRenamed(
            NAME, "_title"
        ),
        postcodes.groupBy("_host").agg(
            collect_set("entity_postcode").alias("_postcodes")
        ),
    )
    enriched_pairs = pairs.join(postcodes_by_host, host("url") == col("_host"), "left")
    enriched_pairs = enriched_pairs.select(
        *pairs.columns,
        array_contains("_postcodes", col("entity_postcode")).alias("same_place"),
    )
    enriched_pairs = enriched_pairs.join(
        title_counts, normalized("company_name") == col("_title"), "left"
    )
    return enriched_pairs.select(
        *pairs.columns,
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("title_hosts", "title_holders")
        ),
        "same_place",
    )


def build_context_features() -> dict[str, Column]:
    """Build title frequency and location features. Requires :func:`with_context`."""
    title_matches_name = normalized("entity_name") == normalized("company_name")
    return {
        "title_names_another": ~title_matches_name & (col("title_holders") > 0),
        "title_names_several": col("title_holders") > 1,
        "title_spread": log1p("title_hosts"),
        "site_in_same_place": col("same_place").eqNullSafe(True),
        "site_in_other_place": col("same_place").eqNullSafe(False),
    }


def _holds(text_col: Column | str, substring_col: str) -> Column:
    return (col(substring_col) != "") & contains(text_col, col(substring_col))


def _trigram_containment(query_col: str, text_col: str) -> Column:
    """Estimate the fraction of ``query_col`` trigrams found in ``text_col``; full containment is the common case."""
    shared_count = size(array_intersect(trigrams(query_col), trigrams(text_col)))
    return when(_holds(text_col, query_col), 1.0).otherwise(
        shared_count / greatest(length(query_col) - 2, lit(1))
    )
