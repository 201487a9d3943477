"""Hash expressions used by the unique-visitor bitmap.

The bitmap offset of an id is a polynomial hash of its decimal text:
start at 0 and, for each character c, set h = (h * seed + code(c)) mod bits.
Reducing at every step keeps the value below 2^29 * 61, so it never overflows a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61


def bitmap_offset(col, bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> Column:
    """Offset in a ``bits``-bit map of the decimal text of ``col`` (a minus sign counts)."""
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda acc, c: F.pmod(acc * F.lit(seed) + F.ascii(c), F.lit(bits)).cast("long"),
    )


def salt(col, n: int) -> Column:
    """A deterministic salt in [0, n) derived from a column; the same row always gets
    the same salt, so recomputing a lost partition gives the same partial counts."""
    return F.pmod(F.xxhash64(F.col(col) if isinstance(col, str) else col), F.lit(n)).cast("int")
