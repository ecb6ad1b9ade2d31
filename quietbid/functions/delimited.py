"""Column expressions for parsing and formatting lines in the landing area's CSV format.

Spark's CSV reader is lenient with malformed quotes, supports only one null token and drops
blank lines. A load has to account for every record, so it parses lines with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
)

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NULL", "null", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted format for each data type. Spark's casts alone would also accept "1e3", "2024" or "yes".
_VALUE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DecimalType: r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)",
    IntegralType: r"[+-]?+[0-9]++",
    BooleanType: r"(?i:true|false|1|0)",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: str) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    return expr(
        f"""if(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
    )


def null_if_token(column: str) -> Column:
    """Replace ``NULL_TOKENS`` in a string column with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return expr(f"if(`{column}` IN ({tokens}), NULL, `{column}`)")


def strict_cast(column: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, or null if malformed or out of range. Ties round away from zero."""
    text = col(column)
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _VALUE_PATTERNS.items():
        if isinstance(data_type, type_class):
            return when(
                text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString())
            )
    raise TypeError(f"the comma format has no spelling for {data_type.simpleString()}")


def tsv_to_csv(line: Column) -> Column:
    """Convert a TSV line to CSV, writing ``NULL`` as an empty field and quoting only where needed."""

    def format_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return (
            when(field == "NULL", "")
            .when(field.contains(",") | field.contains('"'), quoted)
            .otherwise(field)
        )

    return array_join(transform(split(line, "\t"), format_field), ",")
