"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tillroll.functions import let
from tillroll.llm.corpus import (
    WHITESPACE,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from tillroll.operators.joins import join_lookup
from tillroll.sources.scratch import materialize

# Two halves of a 128-bit hash: 64 bits alone would collide among billions of lines.
_LINE_HASH_COLUMNS = ["high", "low"]
_NULL_ID_SENTINEL = 2**63 - 1


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalized line with at
    least ``min_length`` code points that occurs under at least ``min_documents`` distinct IDs is
    kept only under the smallest ID, including any repeats there. Retained lines are not modified.

    Rows with the same ID count as one document. Rows with a null ID also count as one document,
    which sorts last. A null or empty text counts as one empty line and is left unchanged. A text
    with every line removed becomes empty. Other columns and duplicate rows are preserved, and
    empty input produces empty output.

    Lines are shuffled as hashes and positions, and each task emits one count per hash regardless
    of the line's frequency. Texts are shuffled at most once, to join with the positions to drop.
    """
    lines = materialize(_hash_lines(docs, min_length))
    doc_id = coalesce(col("row.doc_id"), lit(_NULL_ID_SENTINEL))
    shared_lines = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(count_distinct(doc_id).alias("documents"), F.min(doc_id).alias("owner"))
        .filter(col("documents") >= min_documents)
    )
    positions_to_drop = (
        join_lookup(lines, shared_lines, _LINE_HASH_COLUMNS)
        .filter(doc_id != col("owner"))
        .groupBy("row")
        .agg(collect_set("position").alias("positions"))
    )
    return join_document_results(
        docs,
        positions_to_drop,
        lambda result: _build_output_columns(result["positions"]),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        "row", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
    normalized = trimmed.filter(length("line") >= min_length).withColumn(
        "line", _lower_ascii("line")
    )
    hash_columns = (
        xxhash64(lit(name), "line").alias(name) for name in _LINE_HASH_COLUMNS
    )
    return normalized.select("row", "position", *hash_columns)


def _lower_ascii(column: str) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent and much faster."""
    return when(length(column) == octet_length(column), lower(column)).otherwise(
        translate(column, string.ascii_uppercase, string.ascii_lowercase)
    )


def _build_output_columns(positions_to_drop: Column) -> dict[str, Column]:
    def drop_lines(lines: Column) -> Column:
        positions_to_keep = array_except(
            sequence(lit(0), size(lines) - 1), positions_to_drop
        )
        return array_join(
            transform(positions_to_keep, lambda position: lines[position]), "\n"
        )

    lines = split(text_or_empty(), "\n")
    return {
        "text": when(positions_to_drop.isNull(), col("text")).otherwise(
            let(lines, drop_lines)
        ),
        "n_lines": size(lines).cast("long"),
        "n_dropped": coalesce(array_size(positions_to_drop), lit(0)).cast("long"),
    }
