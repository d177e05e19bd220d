"""Cast and normalize order numbers, product codes and quantities."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, ltrim, substring_index, translate, trim, when
from pyspark.sql.types import DecimalType, IntegralType, StringType

from shipstop.functions.columns import named


def cast_key_to_string(df: DataFrame, column_name: str) -> Column:
    """Cast a join key to string so that keys from both systems compare consistently.

    Integers become plain decimal strings. Floating-point keys are rejected because they have
    already lost precision and would silently fail to match.
    """
    data_type = df.select(named(column_name)).schema[0].dataType
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if not (isinstance(data_type, (StringType, IntegralType)) or is_integral_decimal):
        raise TypeError(
            f"key {column_name!r} is {data_type.simpleString()}; use text or whole numbers"
        )
    return named(column_name).cast("string")


def clean_key(text: Column) -> Column:
    """Normalize a key to remove spreadsheet formatting artifacts.

    Trim surrounding spaces and uppercase ASCII letters. For numeric keys, also strip leading
    zeros and a trailing ``.0``.
    """
    trimmed = trim(text)
    digits = ltrim(substring_index(trimmed, ".", 1), lit("0"))
    numeric_key = when(digits == "", "0").otherwise(digits)
    return when(trimmed.rlike(r"\A\d++(?:\.0)?\z"), numeric_key).otherwise(
        _upper_ascii(trimmed)
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null or empty."""
    return text.isNull() | (text == "")


def whole_quantity(quantity: Column) -> Column:
    """Truncate the quantity toward zero, preserving nulls."""
    return quantity.cast("bigint")


def _upper_ascii(text: Column) -> Column:
    """Uppercase only ASCII a-z. Most keys contain none of these and skip the translation."""
    translated = translate(text, ascii_lowercase, ascii_uppercase)
    return when(text.rlike("[a-z]"), translated).otherwise(text)
