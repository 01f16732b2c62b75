"""Decoding comma-separated report lines with built-in column functions.

A landed line is ``time,vid,spd,xway,lane,dir,seg,pos``.  The rules:

* fields are the comma-separated pieces with trailing empty pieces dropped
  (a line without a comma is one field, so a blank line has one empty field;
  a line of only commas has none);
* a field parses when it is an optional sign followed by Unicode decimal
  digits and nothing else (no spaces, no ``\\r``), within signed 64 bits;
  digits of other scripts (full-width, Arabic-Indic, ...) count.

Everything runs inside the JVM (regex match, translate, try_cast), so decoding
stays in whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of a landed line.
REPORT_FIELDS = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")
FULL_REPORT_FIELDS = tuple(range(7))  # a full report needs fields 0-6


def _non_ascii_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value."""
    src, dst = [], []
    for cp in range(128, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _non_ascii_digit_map()

# \z anchors at the very end; $ would also match before a trailing \r.
_ASCII_INTEGER = r"^[+-]?[0-9]+\z"
_UNICODE_INTEGER = r"^[+-]?\p{Nd}+\z"


def line_fields(line="line") -> Column:
    """The line's fields as ``array<string>``, trailing empty ones dropped."""
    text = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(text, F.lit(","))
    return (
        F.when(F.locate(",", text) == 0, F.array(text))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def parse_long(field: Column) -> Column:
    """The field as a bigint, or null when it does not parse."""
    ascii_form = F.when(field.rlike(_ASCII_INTEGER), field).when(
        field.rlike(_UNICODE_INTEGER), F.translate(field, _DIGITS_FROM, _DIGITS_TO)
    )
    return ascii_form.try_cast("bigint")


def field_values(fields="fields", indexes=range(8)) -> list[Column]:
    """Parsed values of the given field indexes, named after REPORT_FIELDS.

    A missing field gives null, like a bad one.
    """
    arr = F.col(fields) if isinstance(fields, str) else fields
    return [parse_long(F.get(arr, i)).alias(REPORT_FIELDS[i]) for i in indexes]


def fields_parse(indexes=FULL_REPORT_FIELDS) -> Column:
    """True when every listed field exists and parses (value columns not null)."""
    cond = F.lit(True)
    for i in indexes:
        cond = cond & F.col(REPORT_FIELDS[i]).isNotNull()
    return cond


def first_bad_field(n_fields="n_fields", indexes=FULL_REPORT_FIELDS) -> tuple[Column, Column]:
    """Index and reason of the first listed field that is missing or bad.

    Reason is ``missing`` when the line has too few fields for that index,
    else ``not_integer``.  Both are null for a line whose listed fields parse.
    """
    index = F.lit(None).cast("bigint")
    for i in reversed(list(indexes)):
        index = F.when(F.col(REPORT_FIELDS[i]).isNull(), F.lit(i).cast("bigint")).otherwise(index)
    reason = F.when(index.isNull(), F.lit(None).cast("string")).when(
        index >= F.col(n_fields), F.lit("missing")
    ).otherwise(F.lit("not_integer"))
    return index, reason
