"""Column expressions for parsing RFC 4180 CSV text.

Spark's CSV reader expects all files to share one header and does not expose record numbers or field counts.
Each input file has its own header, so the files are parsed with string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strataline.functions.numeric import finite

# Possessive quantifiers prevent backtracking and recursion on long records.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_PATTERN}|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_PATTERN = rf"({_QUOTED_PATTERN}|[^,]*+),"
_MISSING_PATTERN = r"\A(?: *+|NaN)\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split a file into records, header first. Empty lines are skipped and quoted line breaks do not end a record."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD_PATTERN), 0)


def first_records(text: Column, count: int) -> Column:
    """Return the first `count` records of a file without parsing the rest."""
    head = F.regexp_extract(
        _strip_bom(text), rf"\A(?:(?:\r?\n)*+{_RECORD_PATTERN}){{0,{count}}}+", 0
    )
    return F.regexp_extract_all(head, F.lit(_RECORD_PATTERN), 0)


def header_record(text: Column) -> Column:
    """Return the first record of a file, or null if it has no records."""
    return F.regexp_substr(_strip_bom(text), F.lit(_RECORD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))


def is_missing(field: Column) -> Column:
    """Check whether a field is null, blank or the string "NaN"."""
    return field.isNull() | field.rlike(_MISSING_PATTERN)


def as_text(field: Column) -> Column:
    return F.when(~is_missing(field), field)


def as_number(field: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces. Return null for anything else."""
    return F.when(field.rlike(_DECIMAL_PATTERN), finite(field.try_cast("double")))


def as_integer(field: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent. Return null for anything else."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


TYPE_CONVERTERS = {"string": as_text, "double": as_number, "bigint": as_integer}
