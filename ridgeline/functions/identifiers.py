"""Validation and decoding of national IDs (PESEL) and payment card numbers.

All rules are native expressions: digits are read by code point, so malformed
input gives false or null instead of raising, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PESEL checksum weights of digits 1 to 11; the weighted sum of a valid number
# is divisible by 10.
PESEL_WEIGHTS = [1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1]

# Month offsets of the PESEL birth month and the century each one encodes.
PESEL_CENTURY_BY_MONTH_OFFSET = {80: 1800, 0: 1900, 20: 2000, 40: 2100, 60: 2200}

_ELEVEN_DIGITS = r"^[0-9]{11}\z"
_CARD_DIGITS = r"^[0-9]{13,19}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digit(text: Column, position: int) -> Column:
    """Value of the ASCII digit at 1-based ``position``."""
    return F.ascii(F.substring(text, position, 1)) - 48


def pesel_is_valid(national_id: Column | str) -> Column:
    """True when the text, untrimmed, is 11 ASCII digits with a valid checksum."""
    p = _col(national_id)
    total = sum(w * _digit(p, i + 1) for i, w in enumerate(PESEL_WEIGHTS))
    return F.coalesce(p.rlike(_ELEVEN_DIGITS) & (total % 10 == 0), F.lit(False))


def pesel_birth_date(national_id: Column | str) -> Column:
    """Birth date encoded in an 11-digit PESEL, null when it names no date."""
    p = _col(national_id)
    yy = _digit(p, 1) * 10 + _digit(p, 2)
    mm = _digit(p, 3) * 10 + _digit(p, 4)
    dd = _digit(p, 5) * 10 + _digit(p, 6)
    century = F.lit(None).cast("int")
    month = F.lit(None).cast("int")
    for offset, base in PESEL_CENTURY_BY_MONTH_OFFSET.items():
        in_band = (mm > offset) & (mm <= offset + 12)
        century = F.when(in_band, F.lit(base)).otherwise(century)
        month = F.when(in_band, mm - offset).otherwise(month)
    text = F.format_string("%04d-%02d-%02d", century + yy, month, dd)
    return F.when(p.rlike(_ELEVEN_DIGITS), F.try_to_date(text, "yyyy-MM-dd"))


def pesel_sex(national_id: Column | str) -> Column:
    """'M' when digit 10 of an 11-digit PESEL is odd, 'F' when even, else null."""
    p = _col(national_id)
    return F.when(
        p.rlike(_ELEVEN_DIGITS), F.when(_digit(p, 10) % 2 == 1, "M").otherwise("F")
    )


def card_digits(card_number: Column | str) -> Column:
    """Card number with spaces and hyphens removed."""
    return F.regexp_replace(_col(card_number), "[ -]", "")


def luhn_is_valid(card_number: Column | str) -> Column:
    """True when the card number, separators removed, is 13-19 digits passing Luhn."""
    digits = card_digits(card_number)
    return F.coalesce(
        digits.rlike(_CARD_DIGITS) & F.call_function("luhn_check", digits), F.lit(False)
    )


# Card networks by leading digits: Visa 4; MasterCard 51-55 or 2221-2720;
# American Express 34 or 37; Discover 6011, 65 or 644-649.
CARD_NETWORK_PREFIXES: list[tuple[str, str]] = [
    ("Visa", r"^4"),
    ("MasterCard", r"^(5[1-5]|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)"),
    ("American Express", r"^3[47]"),
    ("Discover", r"^(6011|65|64[4-9])"),
]


def card_network(card_number: Column | str) -> Column:
    """Network named by the card number prefix; 'Other' when none; null for null."""
    digits = card_digits(card_number)
    network = F.lit("Other")
    for name, pattern in reversed(CARD_NETWORK_PREFIXES):
        network = F.when(digits.rlike(pattern), F.lit(name)).otherwise(network)
    return F.when(digits.isNotNull(), network)
