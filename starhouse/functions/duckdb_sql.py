"""DuckDB equivalents of the parsing expressions, used to build each job's cross-check SQL."""

from collections.abc import Iterable, Mapping

from starhouse.functions.text import MISSING_MARKERS

SPACE = r"\t-\r\x{85}\p{Z}"


def listed(values: Iterable[str]) -> str:
    """Format the values as a parenthesised list of SQL string literals."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {expr} NOT IN {listed(MISSING_MARKERS)} THEN {expr} END"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def clean_text_columns(table: str, column_names: Iterable[str]) -> str:
    """Return a subquery that nulls missing-value markers in the given columns and trims them."""
    replacements = ", ".join(
        f"{trim(null_if_missing(name))} AS {name}" for name in column_names
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def is_email(expr: str) -> str:
    """Return a SQL predicate that checks for a valid email address."""
    part_pattern = f"[^@{SPACE}]+"
    return f"coalesce(regexp_full_match({expr}, '{part_pattern}@{part_pattern}[.]{part_pattern}'), false)"


def map_synonyms(expr: str, synonyms: Mapping[str, str]) -> str:
    """Return SQL that maps cleaned text to its canonical value."""
    when_clauses = " ".join(
        f"WHEN '{spelling}' THEN '{canonical}'"
        for spelling, canonical in synonyms.items()
    )
    return f"CASE lower({expr}) {when_clauses} END"


def parse_date_by_format(expr: str) -> dict[str, str]:
    """Return the SQL that parses cleaned text in each date format, in order of precedence."""
    formats = {
        "Y-M-D": (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
        "M/D/Y": (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        "D-Mon-Y": (r"\d{1,2}-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
        "D/M/Y": (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    }
    return {
        name: f"CASE WHEN regexp_full_match({expr}, '{regex}') AND {expr} NOT LIKE '%0000%' "
        f"THEN try_strptime({expr}, '{date_format}')::DATE END"
        for name, (regex, date_format) in formats.items()
    }


def parse_date(expr: str) -> str:
    """Return SQL that parses cleaned text with the first matching date format."""
    return f"coalesce({', '.join(parse_date_by_format(expr).values())})"


def number(expr: str) -> str:
    """Return SQL that parses cleaned text as a decimal."""
    regex = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"if(regexp_full_match({expr}, '{regex}'), try_cast({expr} AS DECIMAL(18, 6)), NULL)"


def parse_money(expr: str) -> str:
    """Return SQL that parses cleaned text as a monetary amount, ignoring dollar signs."""
    return number(trim(f"replace({expr}, '$', '')"))


def to_cents(expr: str) -> str:
    """Return SQL that rounds a decimal to two places with ties to even."""
    return f"if(abs({expr}) % 0.02 = 0.005, trunc({expr}, 2), round({expr}, 2))"


def line_total(price: str, quantity: str) -> str:
    """Return SQL for price times quantity, rounded to cents."""
    return to_cents(f"({price}::DECIMAL(32, 6) * {quantity})")
