"""Flatten JSON documents with unknown schema and nesting depth.

Lines are parsed with the same parser as the cleaning jobs. Each document is then traversed
breadth-first in a single expression that expands only the containers found at each level. Any
depth is therefore handled in one pass, entirely in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    inline,
    lit,
    map_entries,
    octet_length,
    replace,
    sequence,
    size,
    transform,
    when,
)

from tillroll.functions import let, named_struct
from tillroll.functions.documents import JsonValue, parse_document


def count_paths(lines: DataFrame) -> DataFrame:
    """Count the values and documents in ``doc`` for each path and JSON type.

    Paths use dot notation, with ``[]`` for array elements. Lines rejected by the parser are
    counted in an extra row with a null path.
    """

    def to_paths(nodes: Column) -> Column:
        return transform(
            nodes, lambda node: named_struct(path=node["path"], json_type=_type(node))
        )

    def to_count_entries(paths: Column) -> Column:
        def with_weight(keys: Column, weight: int) -> Column:
            return transform(
                keys, lambda path: named_struct(key=path, values=lit(weight))
            )

        return concat(with_weight(paths, 1), with_weight(array_distinct(paths), 0))

    rejected = array(
        named_struct(path=lit(None).cast("string"), json_type=lit("refused"))
    )
    paths = when(col("_document").isNull(), rejected).otherwise(
        _traverse_levels(to_paths, True)
    )
    return (
        lines.select("doc", parse_document("doc").alias("_document"))
        .select(inline(let(paths, to_count_entries)))
        .groupBy("key.path", "key.json_type")
        .agg(
            F.sum("values").alias("value_count"),
            count_if(col("values") == 0).alias("line_count"),
        )
    )


def extract_leaves(lines: DataFrame) -> DataFrame:
    """Return each ``line_id`` with an array of its ``doc``'s ``leaves``, or null if parsing fails.

    A leaf is any value other than a non-empty object, so arrays are not expanded. Numbers, arrays
    and empty objects also retain their ``json`` text.
    """

    def to_leaf(node: Column) -> Column:
        value = JsonValue(node["value"])
        return let(
            _type(node),
            lambda json_type: named_struct(
                path=node["path"],
                json_type=json_type,
                text_value=when(json_type.isin("string", "boolean"), value.spelling()),
                number_value=when(
                    json_type == "number", value.spelling().try_cast("double")
                ),
                array_length=array_size(node["elements"]),
                json=when(
                    json_type.isin("number", "array", "object"), value.spelling()
                ),
            ),
        )

    def to_leaves(nodes: Column) -> Column:
        return transform(
            F.filter(nodes, lambda node: ~_is_non_empty(node["members"])), to_leaf
        )

    parsed = lines.select("line_id", "doc", parse_document("doc").alias("_document"))
    leaves = when(col("_document").isNotNull(), _traverse_levels(to_leaves, False))
    return parsed.select("line_id", leaves.alias("leaves"))


def _traverse_levels(visit: Callable[[Column], Column], expand_arrays: bool) -> Column:
    """Apply ``visit`` to each level below the root of ``_document`` and concatenate the results."""

    def get_children(node: Column) -> Column:
        members = _member_nodes(node["members"], concat(node["path"], lit(".")))
        if not expand_arrays:
            return members
        path = concat(node["path"], lit("[]"))
        return coalesce(
            members, transform(node["elements"], lambda value: _make_node(path, value))
        )

    def is_expandable(node: Column) -> Column:
        return _is_non_empty(node["members"]) | (
            _is_non_empty(node["elements"]) & lit(expand_arrays)
        )

    def descend(state: Column, _: Column) -> Column:
        level = state["level"]
        next_state = named_struct(
            found=concat(state["found"], visit(level)),
            level=flatten(transform(F.filter(level, is_expandable), get_children)),
        )
        return when(size(level) > 0, next_state).otherwise(state)

    # The number of opening brackets is an upper bound on the nesting depth.
    stripped_docs = (replace("doc", lit(bracket), lit("")) for bracket in "{[")
    max_depth = sum(
        octet_length("doc") - octet_length(stripped) for stripped in stripped_docs
    )
    roots = _member_nodes(JsonValue.of_document("_document").members(), lit(""))
    initial = let(
        roots,
        lambda level: named_struct(found=visit(F.slice(level, 1, 0)), level=level),
    )
    return aggregate(sequence(lit(1), max_depth), initial, descend)["found"]


def _member_nodes(members: Column, prefix: Column) -> Column:
    return transform(
        map_entries(members),
        lambda entry: _make_node(concat(prefix, entry["key"]), entry["value"]),
    )


def _make_node(path: Column, value: Column) -> Column:
    parsed = JsonValue(value)
    return named_struct(
        path=path, value=value, members=parsed.members(), elements=parsed.elements()
    )


def _type(node: Column) -> Column:
    return (
        when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .otherwise(JsonValue(node["value"]).scalar_type())
    )


def _is_non_empty(container: Column) -> Column:
    return container.isNotNull() & (size(container) > 0)
