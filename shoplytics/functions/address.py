"""Location attributes taken from the free-text purchase address.

Addresses look like ``12 Elm St, Bayport, CA 94016`` but are not validated;
every attribute is positional, so odd addresses give odd values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters/digits, or runs of anything else.
_WORD_OR_GAP = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD = r"\A[\p{L}\p{N}]"


def state(address: Column) -> Column:
    """The characters at positions L-7 and L-6 (1-based, L = length).

    Positions below 1 are omitted, so addresses of 7 characters give one
    character and shorter ones the empty string.
    """
    n = F.length(address)
    start = F.greatest(n - 7, F.lit(1))
    size = F.greatest(n - 6 - start + 1, F.lit(0))
    return F.substring(address, start, size)


def city(address: Column) -> Column:
    """Second comma-separated field with spaces trimmed; empty if absent."""
    return F.trim(F.split_part(address, F.lit(","), F.lit(2)))


def city_untrimmed(address: Column) -> Column:
    """Second field when split on comma-space, untrimmed; empty if absent."""
    return F.split_part(address, F.lit(", "), F.lit(2))


def zip_code(address: Column) -> Column:
    """The last five characters of the address, as text (leading zeros kept)."""
    return F.right(address, F.lit(5))


def title_case_words(text: Column) -> Column:
    """Upper-case the first letter of every run of letters and digits.

    The rest of each run is lower-cased; other characters stay as they are,
    so ``winston-SALEM`` becomes ``Winston-Salem``.
    """
    pieces = F.regexp_extract_all(text, F.lit(_WORD_OR_GAP), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_WORD),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(fixed, "")


def city_normalized(address: Column) -> Column:
    """The trimmed city, title-cased word by word."""
    return title_case_words(city(address))
