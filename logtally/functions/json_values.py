"""Strict JSON parsing and exact integer conversion.

Spark's JSON reader is too lenient for monetary data: it accepts single quotes, ignores
trailing content after the first value, and parses decimals as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import first_token

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
# Capture groups: sign, integer digits, fractional digits, exponent.
_DECIMAL_PATTERN = r"\A *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
_MAX_LONG_DIGITS = 19


def parse_object(text: Column, schema: str, **options: str) -> Column:
    """Parse text as exactly one standard JSON object; check the result with `is_parsed`."""
    parsed = F.from_json(
        text,
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string",
        {**_STRICT_JSON_OPTIONS, **options},
    )
    return F.when(_has_no_trailing_content(text), parsed)


def is_parsed(parsed: Column) -> Column:
    """Check whether `parse_object` succeeded."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def quote_numbers(text: Column, field_name: str) -> Column:
    """Quote numbers and nulls in JSON fields named `field_name`, and replace true with "1".

    This preserves numeric precision during parsing, and a null result can only mean that the
    field was missing. Valid JSON stays valid and invalid JSON stays invalid.
    """
    name_pattern = "".join(
        rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in field_name
    )
    prefix = rf'("{name_pattern}"\s*:\s*)'
    lookahead = r"(?=\s*[,}])"
    normalized = F.when(
        text.contains("true"),
        F.regexp_replace(text, f"{prefix}true{lookahead}", '$1"1"'),
    ).otherwise(text)
    return F.regexp_replace(
        normalized, f"{prefix}({_JSON_NUMBER_PATTERN}|null){lookahead}", '$1"$2"'
    )


def whole_part(text: Column) -> Column:
    """Truncate a decimal string toward zero; null if it is not numeric or overflows 64 bits.

    The decimal point is shifted with string operations to avoid floating-point rounding.
    """

    def shift_decimal_point(number: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            F.regexp_extract(number, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
        )
        digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
        shift = F.when(exponent == "", 0.0).otherwise(exponent.cast("double"))
        length = F.length(digits) - F.length(fraction) + shift
        length = F.greatest(
            F.lit(0), F.least(length, F.lit(_MAX_LONG_DIGITS + 1))
        ).cast("int")
        return F.concat(sign, F.lit("0"), F.rpad(digits, length, "0")).try_cast(
            "bigint"
        )

    is_simple_decimal = text.rlike(r"\A-?\d{1,18}(?:\.\d*)?\z")
    truncated = first_token(text, ".").cast("bigint")
    return F.when(is_simple_decimal, truncated).when(
        text.rlike(_DECIMAL_PATTERN), shift_decimal_point(text)
    )


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the leading JSON object."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Input that closes the array itself would yield the same length for both suffixes.
    is_single_value = (wrapped_array_length("]") == 1) & (
        wrapped_array_length(",0]") == 2
    )
    return (F.instr(text, "}") == F.length(text)) | is_single_value
