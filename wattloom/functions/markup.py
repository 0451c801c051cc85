"""Extract HTML tables, rows and cells as array columns.

The patterns use possessive quantifiers to avoid backtracking and deep recursion on long or malformed pages. As in a
browser, a row or cell is implicitly closed by the next one. A nested table is extracted as a separate table; the
outer table treats it only as text in the enclosing cell.
"""

import html
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.functions.text import strip

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_ANY_TAG = rf"</?[A-Za-z!?]{_ATTRIBUTES}>"
_NON_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*+>|\z))"
_TABLE_START_TAG = r"(?i)\A<table[\s/>]"
_TABLE_END_TAG = r"(?i)\A</table[\s/>]"
_BEFORE_TABLE_TAG = r"(?i)(?=</?table[\s/>])"
_TABLE_PART = r"(?i)</?(?:table|tr|td|th)(?=[\s/>])"


def _tag_content_pattern(tag_names: str, terminator_tags: str) -> str:
    """Build a regex whose group 1 captures from an opening tag in ``tag_names`` to any tag in ``terminator_tags``."""
    return rf"(?i)<(?:{tag_names})(?=[\s/>]){_ATTRIBUTES}>((?:[^<]++|<(?!/?(?:{terminator_tags})[\s/>]))*+)"


def strip_non_content(page: Column | str) -> Column:
    """Remove comments, scripts and style sheets, which are not rendered as page text."""
    return F.regexp_replace(page, _NON_CONTENT, "")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it per element in an array lambda."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _has_nested_table(page: Column) -> Column:
    return page.rlike(_tag_content_pattern("table", "table") + r"<table[\s/>]")


def _nesting_depths(fragments: Column) -> Column:
    """Return the table nesting depth after each fragment's leading table tag."""

    def append_depth(depths: Column, fragment: Column) -> Column:
        delta = fragment.rlike(_TABLE_START_TAG).cast("int") - fragment.rlike(
            _TABLE_END_TAG
        ).cast("int")
        return F.array_append(
            depths, F.greatest(F.element_at(depths, -1) + delta, F.lit(0))
        )

    return F.slice(
        F.aggregate(fragments, F.lit([0]).cast("array<int>"), append_depth),
        2,
        F.size(fragments),
    )


def _extract_nested_tables(page: Column) -> Column:
    """Extract each table by tracking nesting depth, rewriting the tags of its inner tables as spans."""

    def extract_table(fragments: Column, depths: Column, start: Column) -> Column:
        def rewrite_nested_tags(fragment: Column, index: Column) -> Column:
            is_same_depth = depths[start + index] == depths[start]
            rewritten = F.when(index == 0, fragment).when(
                is_same_depth, F.overlay(fragment, F.lit("</span"), 1, len("</table"))
            )
            return rewritten.otherwise(F.regexp_replace(fragment, _TABLE_PART, "<span"))

        def join_fragments(end: Column) -> Column:
            table_fragments = F.slice(
                fragments,
                start + 1,
                F.when(end > 0, end - 1).otherwise(F.size(fragments)),
            )
            return F.concat_ws(
                "",
                F.transform(table_fragments, rewrite_nested_tags),
                F.when(end > 0, "</table>"),
            )

        return _bind_once(
            F.array_position(
                F.slice(depths, start + 1, F.size(depths)), depths[start] - 1
            ).cast("int"),
            join_fragments,
        )

    def extract_all_tables(fragments: Column, depths: Column) -> Column:
        starts = F.array_compact(
            F.transform(
                fragments,
                lambda fragment, index: F.when(fragment.rlike(_TABLE_START_TAG), index),
            )
        )
        return F.transform(
            starts, lambda start: extract_table(fragments, depths, start)
        )

    return _bind_once(
        F.split(page, _BEFORE_TABLE_TAG),
        lambda fragments: _bind_once(
            _nesting_depths(fragments), partial(extract_all_tables, fragments)
        ),
    )


def tables(page: Column) -> Column:
    """Return the markup of each table, including unclosed ones, ordered by opening tag."""

    def extract_tables(text: Column) -> Column:
        flat_tables = F.regexp_extract_all(
            text,
            F.lit(_tag_content_pattern("table", "table") + r"(?:</table\s*+>)?"),
            0,
        )
        return F.when(_has_nested_table(text), _extract_nested_tables(text)).otherwise(
            flat_tables
        )

    return _bind_once(page, extract_tables)


def extract_table_rows(markup: Column) -> Column:
    """Return the inner HTML of each row. A truncated final row is dropped because it may end mid-number."""
    return F.regexp_extract_all(
        markup, F.lit(_tag_content_pattern("tr", "tr|table") + "(?=<)"), 1
    )


def extract_page_rows(page: Column) -> Column:
    """Apply ``extract_table_rows`` to a whole page. Rows of a nested table follow all rows of its parent table."""

    def extract_rows(text: Column) -> Column:
        flattened_rows = F.flatten(
            F.transform(_extract_nested_tables(text), extract_table_rows)
        )
        return F.when(_has_nested_table(text), flattened_rows).otherwise(
            extract_table_rows(text)
        )

    return _bind_once(page, extract_rows)


def _decode_entities(cells: pa.Array) -> pa.Array:
    """Decode HTML entities in the cell fragments that contain ``&``. Spark has no built-in entity decoder."""
    fragments = cells.values.values
    has_entity = pc.match_substring(fragments, "&")
    decoded = pa.array(
        map(html.unescape, fragments.filter(has_entity).to_pylist()), fragments.type
    )
    fragments = pc.replace_with_mask(fragments, has_entity, decoded)
    return pa.ListArray.from_arrays(
        cells.offsets, pa.ListArray.from_arrays(cells.values.offsets, fragments)
    )


def extract_cell_texts(row: Column | str) -> Column:
    """Return the text of each cell, with the fragments between tags decoded, stripped and joined by a space."""
    cells = F.regexp_extract_all(row, F.lit(_tag_content_pattern("td|th", "td|th")), 1)
    decode_udf = F.arrow_udf(_decode_entities, "array<array<string>>")
    return F.transform(
        decode_udf(F.transform(cells, lambda cell: F.split(cell, _ANY_TAG))),
        lambda fragments: F.array_join(
            F.array_remove(F.transform(fragments, strip), ""), " "
        ),
    )
