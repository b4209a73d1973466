"""Missing values, trimming, synonyms and other text helpers."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = _ASCII_WHITE_SPACE + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Null markers that spreadsheets and DataFrame libraries write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A valid email: no whitespace, one @ with text before it, and a dot inside the domain.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_CSV_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def null_if_missing(column: str) -> Column:
    """Replace missing-value markers with null. Markers padded with whitespace are left as is."""
    return F.expr(f"if(`{column}` IN ({_MARKER_LIST}), NULL, `{column}`)")


def trim(value: Column) -> Column:
    """Trim all Unicode whitespace; Spark's built-in ``trim`` only strips the ASCII space."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def clean_text_column(column: str) -> Column:
    """Replace missing-value markers with null and trim the rest; blank values become empty.

    This runs on every field of every row, and trimming slows down as the character set grows,
    so ASCII text is checked only for ASCII whitespace.
    """
    value = f"`{column}`"
    trim_chars = f"if(length({value}) = octet_length({value}), '{_ASCII_WHITE_SPACE}', '{WHITE_SPACE}')"
    return F.expr(
        f"if({value} IN ({_MARKER_LIST}), NULL, btrim({value}, {trim_chars}))"
    )


def is_valid_email(email: Column) -> Column:
    """Return whether the value is a well-formed email address; false for null."""
    return F.coalesce(email.rlike(EMAIL_PATTERN), F.lit(False))


def canonical(value: Column, synonyms: Mapping[str, str]) -> Column:
    """Look up cleaned text in ``synonyms`` case-insensitively, returning null if unmatched."""
    keys = F.lit([synonym.lower() for synonym in synonyms]).cast("array<string>")
    values = F.lit(list(synonyms.values())).cast("array<string>")
    return F.try_element_at(F.map_from_arrays(keys, values), F.lower(value))


def shape(value: Column) -> Column:
    """Mask ASCII digits as 9, uppercase letters as A and lowercase letters as a."""
    return F.translate(
        value,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def matches_pattern(file_name: Column, pattern: str) -> Column:
    """Return whether a file name matches ``pattern``, where ``*`` is a wildcard."""
    return file_name.like(re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%"))


def csv_fields(line: Column) -> Column:
    """Parse one CSV line into an array of unquoted fields.

    ``from_csv`` pads or truncates a line to its schema; this array's size is the true field count.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
