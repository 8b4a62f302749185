"""Lenient parsing of exported text: unparseable values become null instead of failing the job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from shelfcast.schemas import AMOUNT_TYPE

# Null markers used in exports, matched against the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Any amount of Unicode whitespace; trim() only removes spaces.
_PADDING = r"[\s\p{Z}\x1c-\x1f\x85]*+"
_MANTISSA = r"[+-]?(?>\d+\.?\d*|\.\d+)"

DATE_FORMATS = ("m/d/yyyy", "yyyy-mm-dd")
_DATE_PARTS = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "mm": r"\d\d",
    "m": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A{_PADDING}(?:{pattern}){_PADDING}\z"


def equals_trimmed(text: str, expected: str) -> str:
    """Check whether the text matches ``expected``, ignoring surrounding whitespace."""
    return f"({text} RLIKE r'{_anchor_with_padding(expected)}')"


def null_if_missing(text: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"IF({text} IN ({markers}), NULL, {text})"


def parse_amount(text: str) -> str:
    """Parse a decimal with optional thousands separators, sign and exponent, rounded half up to four places.

    Even ``try_cast`` hangs or throws on values such as 1e-999999999, so exponents longer than three
    digits are never passed to it: such a number either overflows or is effectively zero.
    """
    decimal_pattern = _anchor_with_padding(rf"({_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?)")
    near_zero_pattern = _anchor_with_padding(
        rf"{_MANTISSA}[eE]-0*+\d{{4,}}|(?![^eE]*[1-9]){_MANTISSA}[eE][+-]?\d+"
    )
    return f"""coalesce(
        try_cast(regexp_extract(replace({text}, ','), r'{decimal_pattern}', 1) AS {AMOUNT_TYPE.simpleString()}),
        IF(replace({text}, ',') RLIKE r'{near_zero_pattern}', 0, NULL))"""


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse a date using the first of ``formats`` that matches the entire trimmed text and yields a valid date.

    ``m`` and ``d`` match one or two digits, ``mm`` and ``dd`` two, and ``yyyy`` four. ``yy`` is a year in 2000-2099.
    """
    return f"coalesce({', '.join(_parse_date_as(text, date_format) for date_format in formats)})"


def _parse_date_as(text: str, date_format: str) -> str:
    tokens = re.findall("y+|m+|d+|(?s:.)", date_format)
    parts = [token for token in tokens if token not in "/-. "]
    if sorted(part[0] for part in parts) != ["d", "m", "y"] or not set(parts) <= set(
        _DATE_PARTS
    ):
        raise ValueError(
            f"{date_format!r} is no date format: it needs a year, a month and a day out of {list(_DATE_PARTS)}"
        )
    pattern = "".join(
        f"({_DATE_PARTS[token]})" if token in parts else f"[{token}]"
        for token in tokens
    )
    group_refs = {part[0]: f"${index}" for index, part in enumerate(parts, start=1)}
    iso_replacement = f"{'20' if 'yy' in parts else ''}{group_refs['y']}-{group_refs['m']}-{group_refs['d']}"
    catch_all = "(?s:.+)"
    return f"try_cast(regexp_replace({text}, r'{_anchor_with_padding(pattern)}|{catch_all}', '{iso_replacement}') AS DATE)"
