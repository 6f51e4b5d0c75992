"""Column expressions: truncation, hashing, day numbers and shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the MinHash row functions: the Mersenne prime 2^31 - 1.
MERSENNE_31 = (1 << 31) - 1


def truncate_toward_zero(c: Column) -> Column:
    """Whole-number part of a double, as a double (4.5 -> 4.0, -0.5 -> 0.0)."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def md5_prefix_hash(c: Column) -> Column:
    """First eight hex digits of the MD5 of the UTF-8 string, as an unsigned int."""
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")


def chunk_of(c: Column, chunks: int) -> Column:
    """Deterministic chunk number of a key, independent of partitioning."""
    return F.pmod(md5_prefix_hash(c), F.lit(chunks)).cast("int")


def utc_day(c: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def space_tokens(text: Column) -> Column:
    """Pieces between single space characters; empty pieces are kept."""
    return F.split(text, " ", -1)


def shifted_tokens(tokens: Column, width: int = 3) -> Column:
    """Array of structs (t0, .., t{width-1}): each token with the ones after it.

    Built from shifted slices with ``arrays_zip``, which pads the shorter
    slices with nulls; a struct whose last field is null starts fewer than
    ``width`` tokens before the end. No lambda is involved, so the whole
    expression stays in generated code.
    """
    return F.arrays_zip(*[F.slice(tokens, k + 1, F.size(tokens)).alias(f"t{k}")
                          for k in range(width)])
