"""Text helpers: keyword tests, Unicode digits, number formatting."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``words`` as a substring."""
    out = F.lit(False)
    for w in words:
        out = out | (F.instr(text, w) > 0)
    return out


@lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Generated from the Unicode database rather than listed, so that any
    script's digits (full-width, Arabic-Indic, Devanagari, ...) are covered.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        d = unicodedata.decimal(ch, None)
        if d is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(d))
    return "".join(src), "".join(dst)


def ascii_digits(text: Column) -> Column:
    """Replace every Unicode decimal digit with the ASCII digit of the same value."""
    src, dst = _decimal_digits()
    return F.translate(text, src, dst)


def first_digit_run(text: Column) -> Column:
    """The first maximal run of Unicode decimal digits, as ASCII digits without
    leading zeros ('' for a run of zeros); null when the text has no digit."""
    run = F.regexp_extract(F.coalesce(text, F.lit("")), r"(\p{Nd}+)", 1)
    return F.when(F.length(run) > 0, F.regexp_replace(ascii_digits(run), r"^0+", ""))


def capped_number(digits: Column, default: int, cap: int) -> Column:
    """Read ``first_digit_run``'s output as an integer: ``default`` without a run,
    ``cap`` when larger. A run of any length is handled without overflow."""
    width = len(str(cap))
    value = F.when(F.length(digits) == 0, F.lit(0)).when(
        F.length(digits) > width, F.lit(cap)
    ).otherwise(F.least(digits.cast("int"), F.lit(cap)))
    return F.when(digits.isNull(), F.lit(default)).otherwise(value).cast("int")


def first_number_capped(text: Column, default: int, cap: int) -> Column:
    """The first run of decimal digits read as an integer, ``default`` when there is
    none (or the text is null), and ``cap`` when it is larger."""
    return capped_number(first_digit_run(text), default, cap)


def thousands(c: Column) -> Column:
    """An integer with thousands separators (12,345)."""
    return F.format_number(c.cast("double"), 0)


def one_decimal(c: Column) -> Column:
    return F.format_number(c.cast("double"), 1)
