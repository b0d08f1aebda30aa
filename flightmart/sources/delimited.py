"""Parse lines of delimited text into raw records.

Spark's CSV reader silently repairs malformed quoting and flags ragged rows. Ingestion needs the
opposite: badly quoted lines are rejected with a reason, and ragged rows are padded or truncated.
Lines are therefore split with built-in string functions, in the same stage as the scan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from flightmart.functions.numbers import try_parse_long
from flightmart.tables import DATA_COLUMNS

# Strings that represent null in a source file.
NULL_TOKENS = ("", "NULL", "null", "N/A")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_FIELD_PATTERN = r' *+"[^"]*+(?:""[^"]*+)*+" *+'


@dataclass(frozen=True)
class Layout:
    """A file format, defined by a single-character delimiter and the raw column names in field order."""

    name: str
    delimiter: str
    fields: tuple[str, ...]

    @property
    def separator_pattern(self) -> str:
        return re.escape(self.delimiter)

    @property
    def field_pattern(self) -> str:
        return rf'(?:{_QUOTED_FIELD_PATTERN}| *+(?!")[^{self.separator_pattern}]*+)'


CSV = Layout(
    "csv", ",", tuple(name for name in DATA_COLUMNS if name != "passenger_status")
)
TSV = Layout("tsv", "\t", tuple(name for name in DATA_COLUMNS if name != "row_no"))
LAYOUTS = {layout.name: layout for layout in (CSV, TSV)}


def reject_reason(line: Column, layout: Layout) -> Column:
    """Return a line's rejection reason, based on its first malformed field, or null if the line is valid."""
    valid_prefix = rf"\A(?:{layout.field_pattern}{layout.separator_pattern})*+"
    return (
        when(trim(line) == "", "blank")
        .when(
            ~line.contains('"')
            | line.rlike(rf"{valid_prefix}{layout.field_pattern}\z"),
            None,
        )
        .when(line.rlike(valid_prefix + _QUOTED_FIELD_PATTERN), "text_after_quote")
        .otherwise("unclosed_quote")
    )


def split_fields(line: Column, layout: Layout) -> Column:
    """Split a valid line into fields, preserving their spaces and quotes."""
    pattern = f"({layout.field_pattern}){layout.separator_pattern}"
    quote_aware_split = regexp_extract_all(
        concat(line, lit(layout.delimiter)), lit(pattern)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(
        split(line, layout.separator_pattern)
    )


def unquote(field: Column) -> Column:
    """Trim a field and, if it is quoted, strip the enclosing quotes and unescape doubled quotes."""
    trimmed = trim(field)
    unquoted = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(trimmed.startswith('"'), unquoted).otherwise(trimmed)


def cast_columns(df: DataFrame, layout: Layout, *passthrough_cols: str) -> DataFrame:
    """Replace null tokens with null in the string columns of ``layout`` and cast ``age`` to long."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    nullify_exprs = [
        f"IF({name} IN ({tokens}), NULL, {name}) AS {name}" for name in layout.fields
    ]
    return df.selectExpr(*nullify_exprs, *passthrough_cols).withColumn(
        "age", try_parse_long(col("age"))
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each valid (``source_file``, ``line_text``) row into a record with its ``_source_file``.

    Fields map to columns by position: missing fields become null and extra fields are dropped.
    """
    line = col("line_text")
    needs_cleanup = (
        line.contains('"')
        | line.contains(f" {layout.delimiter}")
        | line.contains(f"{layout.delimiter} ")
    )
    # Unquoting the array rather than each column keeps the generated code small enough for the JIT compiler.
    # The transform is interpreted, though, so skip it for lines with no quoted or space-padded fields.
    fields = when(
        needs_cleanup, transform(split_fields(line, layout), unquote)
    ).otherwise(split(trim(line), layout.separator_pattern))
    split_df = lines.filter(reject_reason(line, layout).isNull()).select(
        fields.alias("fields"), "source_file"
    )
    field_exprs = [
        f"get(fields, {position}) AS {name}"
        for position, name in enumerate(layout.fields)
    ]
    return cast_columns(
        split_df.selectExpr(*field_exprs, "source_file AS _source_file"),
        layout,
        "_source_file",
    )
