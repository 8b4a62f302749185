"""SQL expressions that parse CSV records and fields from a string column.

Spark's CSV source applies one header to all files and silently truncates records with extra fields, so
exports are parsed with string functions instead. Only records containing a quote need the slower,
quote-aware pattern. No pattern backtracks, so matching takes linear time and constant stack depth.
"""

from __future__ import annotations

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
# A quote is an opening quote only at the start of a field. Anywhere else it is a literal character.
_OPENING_QUOTE = r'"(?<![^,\n]")'
# Matches unquoted text, quoted fields (the last may be truncated), literal quotes and lone carriage returns.
_RECORD = rf'(?:[^"\r\n]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|"|\r(?!\n))++'
_FIELD = rf'(?>(?:"{_QUOTED_CONTENT}")?[^,]*)'
# Skips unquoted text, closed quoted fields and literal quotes; any remaining quote is unclosed.
_ENDS_INSIDE_QUOTES = rf'\A(?:[^"]+|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|(?<=[^,\n])")*+"'
_PREAMBLE = r"\A\x{FEFF}?+(?:[ \t]*(?:\r?\n|\z))*+"


def split_records(text: str) -> str:
    """Split CSV text into records, ignoring a byte order mark, leading blank lines and empty lines."""
    return f"regexp_extract_all(regexp_replace({text}, r'{_PREAMBLE}', ''), r'{_RECORD}', 0)"


def first_record(text: str) -> str:
    """Return the first record that ``split_records`` would produce, or an empty string if there is none."""
    return f"regexp_extract({text}, r'{_PREAMBLE}({_RECORD})', 1)"


def has_unclosed_quote(text: str) -> str:
    """Check whether the text ends inside a quoted field, as can happen in a truncated file."""
    return f"(({text}) RLIKE r'{_ENDS_INSIDE_QUOTES}')"


def split_raw_fields(record: str) -> str:
    """Split a record into fields, preserving any enclosing quotes."""
    quote_aware = f"regexp_extract_all({record} || ',', r'({_FIELD}),', 1)"
    return f"IF({_has_quote(record)}, {quote_aware}, split({record}, ','))"


def unquote(field: str) -> str:
    content = rf"""regexp_replace({field}, r'\A"({_QUOTED_CONTENT})"', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({content}, '""', '"'), {field})"""


def field_at(record: str, index: str) -> str:
    """Return the unquoted field at a zero-based index, or null. Only records with a quote are split past that field."""
    quote_aware = unquote(f"get({split_raw_fields(record)}, {index})")
    return f"IF({_has_quote(record)}, {quote_aware}, get(split({record}, ',', {index} + 2), {index}))"


def has_extra_fields(record: str, width: str) -> str:
    """Check whether a record has more than ``width`` fields. Quoted commas are stripped only when necessary."""

    def has_too_many_commas(text: str) -> str:
        return f"octet_length(substring_index({text}, ',', {width})) < octet_length({text})"

    outside_quotes = (
        f"""regexp_replace({record}, r'{_OPENING_QUOTE}{_QUOTED_CONTENT}"?', '')"""
    )
    return f"({has_too_many_commas(record)} AND {has_too_many_commas(outside_quotes)})"


def _has_quote(record: str) -> str:
    return f"""contains({record}, '"')"""
