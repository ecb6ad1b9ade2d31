"""Conversion between text lines and typed rows. An invalid record gets a reject reason and never affects others."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from quietbid.functions.delimited import (
    NULL_TOKENS,
    null_if_token,
    split_fields,
    strict_cast,
    unquote,
)
from quietbid.schemas import TEXT, Field, TableSpec

_LINE_BREAK = r"[\r\n]"


def split_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Split ``line_text`` into string columns, named by their position in ``spec``.

    A line with malformed quoting or the wrong number of fields gets nulls and a ``reject_reason``.
    """
    expected = len(spec.fields)
    actual = size("_fields")
    field_count_error = format_string(f"expected {expected} fields, found %d", actual)
    reason = when(col("_fields").isNull(), "broken quoting").when(
        actual != expected, field_count_error
    )
    field_exprs = (
        f"if(reject_reason IS NULL, get(_fields, {i}), NULL) AS {name}"
        for i, name in enumerate(spec.columns)
    )
    return (
        lines.withColumn("_fields", split_fields(col("line_text")))
        .withColumn("reject_reason", reason)
        .selectExpr("* EXCEPT (_fields)", *field_exprs)
        .withColumns({name: unquote(name) for name in spec.columns})
        .withColumns({name: null_if_token(name) for name in spec.columns})
    )


def conform_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast string columns to their declared types and record each row's first failed rule in ``reject_reason``.

    An existing reject reason is preserved. Columns missing from the input are added with their defaults.
    """
    defaults = {field.name: field.default for field in spec.fields} | {
        "reject_reason": None
    }
    missing_columns = {
        name: lit(default).cast("string")
        for name, default in defaults.items()
        if name not in df.columns
    }
    return (
        df.withColumns(missing_columns)
        .withColumns(
            {
                _typed_column_name(field): strict_cast(field.name, field.type)
                for field in spec.fields
            }
        )
        .withColumn(
            "reject_reason", coalesce("reject_reason", _first_failed_rule(spec.fields))
        )
        .withColumns(
            {field.name: col(_typed_column_name(field)) for field in spec.fields}
        )
        .drop(*map(_typed_column_name, spec.fields))
    )


def parse_records(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse lines into the typed columns of ``spec``, with a ``reject_reason`` that is null for valid records."""
    return conform_table(split_records(lines, spec), spec)


def replace_line_breaks(df: DataFrame) -> DataFrame:
    """Replace each carriage return and line feed in string columns with a space, so records fit on one line."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns(
        {name: regexp_replace(name, _LINE_BREAK, " ") for name in string_columns}
    )


def find_altered_text(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report each value that cannot round-trip as text: ``tbl``, ``column_name``, ``reason`` and its row as JSON."""

    def check_column(name: str) -> Column:
        text = col(name)
        reason = when(text.isin(*NULL_TOKENS), "loads as null").when(
            text.rlike(_LINE_BREAK), "holds a line break"
        )
        return struct(lit(name).alias("column_name"), reason.alias("reason"))

    checks = inline(
        array(
            *(check_column(field.name) for field in spec.fields if field.type == TEXT)
        )
    )
    violations = df.select(struct("*").alias("source_row"), checks).filter(
        "reason IS NOT NULL"
    )
    return violations.selectExpr(
        f"'{spec.name}' AS tbl",
        "column_name",
        "reason",
        "to_json(source_row) AS source_row",
    )


def _first_failed_rule(fields: Sequence[Field]) -> Column:
    cases = (
        f"WHEN {condition} THEN '{field.name} {message}'"
        for field in fields
        for condition, message in _validation_rules(field)
    )
    return expr(f"CASE {' '.join(cases)} END")


def _validation_rules(field: Field) -> Iterator[tuple[str, str]]:
    """Yield a SQL failure condition and an error message for each rule that applies to ``field``."""
    if field.required:
        yield f"{field.name} IS NULL", "is missing"
    if field.max_length:
        yield f"length({field.name}) > {field.max_length}", f"is over {field.max_length} characters"
    if field.type != TEXT:
        yield f"{field.name} IS NOT NULL AND {_typed_column_name(field)} IS NULL", f"is not a valid {field.type.simpleString()}"


def _typed_column_name(field: Field) -> str:
    return f"_typed_{field.name}"
