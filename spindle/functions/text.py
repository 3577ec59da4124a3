"""Text cleaning: years cut from identifiers, money text, address keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional surrounding blanks.
_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A number written with thousands commas, such as 1,204.10.
_GROUPED_NUMBER = r"^\s*[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\s*$"


def year_from_text(text: Column | str, start: int) -> Column:
    """The four characters from 1-based ``start`` as an int year, or null unless all are digits."""
    part = F.substring(F.col(text) if isinstance(text, str) else text, start, 4)
    digits_only = (F.length(part) == 4) & (F.translate(part, "0123456789", "") == "")
    return F.when(digits_only, part.cast("int"))


def number_or_null(text: Column, dtype: str = "decimal(28,8)") -> Column:
    """Read plain decimal text as ``dtype``; anything else (``1d``, ``1e3``, ``''``) is null."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(dtype))


def money_amount(text: Column, dtype: str = "decimal(18,2)") -> Column:
    """Money text as an exact amount: one leading ``$`` and thousands commas are dropped.

    ``'$1,234.50'`` -> 1234.50; null, empty or otherwise unreadable text -> null.
    """
    bare = F.regexp_replace(text, r"^\$", "")
    plain = F.when(bare.rlike(_GROUPED_NUMBER), F.regexp_replace(bare, ",", "")).otherwise(bare)
    return number_or_null(plain, dtype)


def money_first_dollar(text: Column, dtype: str = "decimal(28,8)") -> Column:
    """Money text read the way a first-match substitution reads it.

    Only the first ``$`` (wherever it is) is removed and no comma is, so ``'$1,000.00'``
    is unreadable and gives null. Used where money must be read by this stricter rule.
    """
    return number_or_null(F.regexp_replace(text, r"^([^$]*)\$", "$1"), dtype)


def collapse_spaces(text: Column) -> Column:
    """Upper-case text with white-space runs made one space and the ends trimmed; '' is null."""
    key = F.upper(F.trim(F.regexp_replace(text, r"\s+", " ")))
    return F.when(key != "", key)


def dollars(amount: Column) -> Column:
    """A dollar label such as ``$20,000`` for an amount, rounded to whole dollars with
    ties to even (1234.5 -> ``$1,234``)."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def percent(share: Column) -> Column:
    """A percent label for a ratio, rounded to a whole percent with ties to even (as
    :func:`dollars` rounds): 3 -> ``300%``, 6.125 -> ``612%``, 6.375 -> ``638%``."""
    return F.concat(F.bround(share * 100, 0).cast("bigint").cast("string"), F.lit("%"))
