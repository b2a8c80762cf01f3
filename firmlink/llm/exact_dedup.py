"""Find exact duplicates by comparing manifests: the ordered ids of each text's content-defined chunks.

Chunks are shuffled once, to check for digest collisions. Later stages shuffle only the manifests,
which are about 1% of the size of their texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmlink.llm.documents import document_key, deduplicate_documents, sanitized_text
from firmlink.operators.sizing import broadcast_if_small
from firmlink.operators.skew import skew_join
from firmlink.sinks.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]+|(?<! ))"

# Candidate chunk boundaries fall after each period, or after 1,024 characters without one.
_PIECE_PATTERN = r"(?s)[^.]{1,1023}+.?|\."

# Average number of pieces per chunk. Chunks are capped at four times this number.
_PIECES_PER_CHUNK = 16

_COLLISION_BROADCAST_BYTES = 16 * 2**20


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns, per document, ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept``, ``text_sha256`` of the normalized text, the ``document`` key and
    ``row_count``. The result is exact for any ``digest_bits``.

    Null text is treated as empty, and texts may have any length. Duplicate rows produce one output row.
    A row with a null id is kept only if all ids in its group are null. Empty input gives empty output.
    """
    manifests = materialize(build_chunk_manifests(docs, digest_bits))
    groups = manifests.groupBy("recipe").agg(
        F.min("document").alias("first"), count("*").alias("members")
    )
    joined = skew_join(manifests, groups.filter("members > 1"), "recipe", "left")
    canonical_key = coalesce("first", "document")
    return joined.select(
        "document.doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        (canonical_key == col("document")).alias("kept"),
        "text_sha256",
        "document",
        "row_count",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one unmodified row of ``docs`` for each group found by :func:`find_exact_duplicates`."""
    return deduplicate_documents(docs, find_exact_duplicates(docs))


def build_chunk_manifests(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Build a manifest (``recipe``) per ``document``; manifests match exactly when normalized texts do.

    A chunk is identified by its digest. If the byte-wise check finds a digest collision, the ids
    of the colliding chunks also include their content.
    """
    chunks = split_content_defined_chunks(docs).withColumn(
        "digest", shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    )
    digest_counts = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions = materialize(digest_counts.filter("count > 1"))
    flagged_chunks = chunks.join(
        broadcast_if_small(collisions, _COLLISION_BROADCAST_BYTES), "digest", "left"
    )
    entry = struct(
        "position", "digest", when(col("count") > 1, col("chunk")).alias("content")
    )
    manifest_entries = flagged_chunks.select(
        "document", "text_sha256", entry.alias("step")
    )
    return manifest_entries.groupBy("document", "text_sha256").agg(
        sort_array(collect_set("step")).alias("recipe"),
        count_if(col("step.position") == 0).alias("row_count"),
    )


def split_content_defined_chunks(docs: DataFrame) -> DataFrame:
    """Split normalized texts into rows of ``position`` and ``chunk``. An empty text gives one empty chunk.

    A chunk boundary depends only on the hash of the piece before it, so an edit affects only the
    surrounding chunks.
    """
    normalized = docs.select(
        document_key(),
        regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    pieces = normalized.select(
        "document",
        sha2("text", 256).alias("text_sha256"),
        regexp_extract_all("text", lit(_PIECE_PATTERN), 0).alias("pieces"),
    )
    boundaries_sql = f"""array_compact(transform(pieces, (piece, at) ->
        IF(pmod(xxhash64(piece), {_PIECES_PER_CHUNK}) = 0 AND at + 1 < size(pieces), at + 1, NULL)))"""
    max_pieces = 4 * _PIECES_PER_CHUNK
    chunks_sql = f"""flatten(zip_with(array_prepend(cuts, 0), array_append(cuts, size(pieces)), (start, stop) ->
        transform(sequence(start, greatest(stop - 1, start), {max_pieces}), at ->
            array_join(transform(sequence(at, least(stop, at + {max_pieces}) - 1), next -> get(pieces, next)), ''))))"""
    return pieces.withColumn("cuts", expr(boundaries_sql)).select(
        "document",
        "text_sha256",
        posexplode_outer(expr(chunks_sql)).alias("position", "chunk"),
    )
