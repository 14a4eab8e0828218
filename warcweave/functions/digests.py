"""Digests of binary columns, computed on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4648 base32 alphabet.
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """RFC 4648 base32 (upper case, 32 characters) of the SHA-1 of ``data``.

    The 40 hex digits are read five at a time (20 bits), each giving four 5-bit symbols.
    """
    hexd = F.sha1(data)
    symbols = []
    for chunk in range(8):
        bits = F.conv(hexd.substr(chunk * 5 + 1, 5), 16, 10).cast("long")
        for shift in (15, 10, 5, 0):
            idx = F.shiftright(bits, shift).bitwiseAND(31)
            symbols.append(F.lit(BASE32_ALPHABET).substr(idx + 1, F.lit(1)))
    return F.concat(*symbols)
