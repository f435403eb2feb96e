"""Column expressions for parsing RFC 4180 CSV files stored in a string column.

Each export has its own header, but Spark's CSV reader applies one header to the whole scan and
cannot parse multi-line records from a column. The patterns use possessive quantifiers for
repetition to avoid backtracking and stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillstar.functions.money import is_finite

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# Quoting only begins at the start of a field, so a stray quote cannot consume later records.
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_PATTERN = rf"({_QUOTED_PATTERN}|[^,]*+),"

_INTEGER_PATTERN = r"-?[0-9]++"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def split_records(content: Column) -> Column:
    """Split CSV content into records, header first, dropping any BOM and empty lines."""
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return F.regexp_extract_all(
        without_bom.otherwise(content), F.lit(_RECORD_PATTERN), 0
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving the original quoting."""
    return F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
    ).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, unescaped).otherwise(field)


def is_number(text: Column) -> Column:
    """Check whether the text is numeric, with an optional sign, decimal point and exponent."""
    return _is_full_match(text, _NUMBER_PATTERN)


def is_zero_padded(text: Column) -> Column:
    """Check whether casting the text to a number would drop leading zeros."""
    return _is_full_match(text, "0[0-9]++")


def parse_integer(
    text: Column, data_type: DataType, allow_point_zero: bool = False
) -> Column:
    """Parse an integer with an optional minus sign, returning null if malformed or out of range.

    Set ``allow_point_zero`` to accept 25.0 from tools that store nullable integers as floats.
    """
    if allow_point_zero:
        digits = F.when(
            _is_full_match(text, rf"{_INTEGER_PATTERN}(?:\.0)?"),
            F.substring_index(text, ".", 1),
        )
    else:
        digits = F.when(_is_full_match(text, _INTEGER_PATTERN), text)
    return digits.try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a double, returning null if malformed or non-finite."""
    value = text.try_cast("double")
    return F.when(is_number(text) & is_finite(value), value)


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, dropping an optional time suffix. Return null if invalid."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.substr(1, 10)).try_cast(
        "date"
    )
