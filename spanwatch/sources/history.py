"""Parse historical CSV logs from raw lines that may be headers, truncated or concatenated.

Spark's CSV reader silently repairs broken quoting and accepts padded numbers, so lines are
validated against the grammar here instead. Nearly all match a fast-path regex for simply formatted
records. Only the rest are validated field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from spanwatch.operators.rows import last_per_key, with_column_evaluated_once
from spanwatch.schemas import DOUBLE, POSITION, POSITION_KEY, SHIP_RECORD, TEXT

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# One field and its comma, anchored to the previous match: quoted, or free of quotes and commas.
_FIELD = rf'\G("?)((?<="){_QUOTED_TEXT}|[^",]*+)\1,'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_PLAIN_INTEGER = r"(?:-?\d++(?:\.0*+)?+)?+"
_PLAIN_FIELDS = {TEXT: _ANY_FIELD, DOUBLE: r"(?:-?\d{1,99}+(?:\.\d*+)?+)?+"}
_PLAIN_RECORD = ",".join(
    _PLAIN_FIELDS.get(dtype, _PLAIN_INTEGER) for dtype in SHIP_RECORD.values()
)
_ANY_RECORD = ",".join([_ANY_FIELD] * len(SHIP_RECORD))
_NUMBER = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_INVALID_NUMBER = "?"


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse each line into a `status` and, if the status is 'ok', a ship record.

    The first matching status applies: 'blank', 'header', 'malformed' (broken quoting, wrong field
    count or an invalid number), 'no_key' (missing ship ID or time), then 'ok'.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD), 2)
    plain_fields = when(text.contains('"'), fields).otherwise(split(text, ","))
    validated = when(text.rlike(rf"\A{_PLAIN_RECORD}\z"), plain_fields).when(
        text.rlike(rf"\A{_ANY_RECORD}\z"), transform(fields, _normalize_field)
    )
    raw_cols = {
        name: expr(f"_fields[{index}]") for index, name in enumerate(SHIP_RECORD)
    }
    values = [
        _cast_field(raw_cols[name], dtype).alias(name)
        for name, dtype in SHIP_RECORD.items()
    ]
    parsed = with_column_evaluated_once(lines, "_fields", validated).withColumn(
        "_record", struct(*values)
    )

    has_invalid_number = " OR ".join(
        f"(_record.{name} IS NULL AND _fields[{index}] != '')"
        for index, name in enumerate(SHIP_RECORD)
    )
    status = (
        when(text == "", "blank")
        .when(substring_index(text, ",", 1).isin("ship_id", '"ship_id"'), "header")
        .when(expr(f"_fields IS NULL OR {has_invalid_number}"), "malformed")
        .when(expr("_record.ship_id IS NULL OR _record.time IS NULL"), "no_key")
        .otherwise("ok")
    )
    record_exprs = [
        f"if(status = 'ok', _record.{name}, NULL) AS {name}" for name in SHIP_RECORD
    ]
    return with_column_evaluated_once(parsed, "status", status).selectExpr(
        *lines.columns, "status", *record_exprs
    )


def history_to_positions(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to position rows, deduplicating by key and keeping the last line."""
    valid_lines = parsed.filter("status = 'ok'").select("line_id", *POSITION)
    return last_per_key(valid_lines, POSITION_KEY, "line_id").select(*POSITION)


def damaged_lines(parsed: DataFrame) -> DataFrame:
    """Return lines that are malformed or missing a key, with their source file and line ID."""
    invalid_lines = parsed.filter(col("status").isin("malformed", "no_key"))
    return invalid_lines.select("file_name", "line_id", "status", "line_text")


def _normalize_field(field: Column, index: Column) -> Column:
    """Normalize a field for `_cast_field`. Invalid numbers become a sentinel that fails to cast."""

    def has_type(expected: DataType) -> Column:
        return index.isin(
            [i for i, dtype in enumerate(SHIP_RECORD.values()) if dtype == expected]
        )

    is_finite = field.rlike(_NUMBER) & (F.abs(field.try_cast("double")) < float("inf"))
    integer = when(_is_integral(field), field.try_cast("decimal(38, 0)").cast("string"))
    number = when(has_type(DOUBLE), when(is_finite, field)).otherwise(integer)
    return when(has_type(TEXT) | (field == ""), field).otherwise(
        nvl(number, lit(_INVALID_NUMBER))
    )


def _cast_field(field: Column, dtype: DataType) -> Column:
    if dtype == TEXT:
        value = replace(field, lit('""'), lit('"'))
    elif dtype == DOUBLE:
        value = field.try_cast("double")
    else:
        value = substring_index(field, ".", 1).try_cast(dtype.simpleString())
    # Skip empty fields: each failed cast throws an exception inside Spark, which is far too slow.
    return when(field != "", value)


def _is_integral(text: Column) -> Column:
    """Check whether a decimal string has no fractional part after applying its exponent."""
    integer, fraction, exponent = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    num_digits = length(regexp_replace(concat(integer, fraction), "(?<!0)0++$", ""))
    has_no_fraction = num_digits - length(integer) <= zeroifnull(
        exponent.try_cast("double")
    )
    return text.rlike(_NUMBER) & ((num_digits == 0) | has_no_fraction)
