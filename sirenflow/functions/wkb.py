"""Points in extended well-known binary (EWKB), decoded by built-in functions.

The text form is hexadecimal: one byte for the byte order, four for the geometry type with
its flags, four for the reference system if flagged, and eight for each coordinate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = 1
HAS_Z, HAS_M, HAS_SRID = 0x80000000, 0x40000000, 0x20000000
#: Parts of a 64-bit floating-point number.
FRACTION_BITS, EXPONENT_MASK, EXPONENT_BIAS = 52, 0x7FF, 1023


def _bytes(text: Column, start: Column | int, count: int, little: Column) -> Column:
    """``count`` bytes from byte ``start`` (from 0) of a hexadecimal text, as hexadecimal with the highest byte first."""
    part = F.substr(text, F.lit(start) * 2 + 1, F.lit(2 * count))
    turned = F.regexp_replace(part, "(..)" * count, "".join(f"${n}" for n in range(count, 0, -1)))
    return F.when(little, turned).otherwise(part)


def double_from_hex(bits: Column) -> Column:
    """The 64-bit floating-point number whose bits are the 16 hexadecimal digits ``bits``, highest first."""
    whole = F.conv(bits, 16, -10).cast("long")
    exponent = F.shiftrightunsigned(whole, FRACTION_BITS).bitwiseAND(F.lit(EXPONENT_MASK))
    fraction = whole.bitwiseAND(F.lit((1 << FRACTION_BITS) - 1))
    # Subnormal numbers have no leading one and the exponent of the smallest normal ones.
    size = (F.when(exponent > 0, fraction + (1 << FRACTION_BITS)).otherwise(fraction).cast("double")
            * F.pow(F.lit(2.0), F.greatest(exponent, F.lit(1)) - (EXPONENT_BIAS + FRACTION_BITS)))
    size = F.when(exponent < EXPONENT_MASK, size).when(fraction == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return F.when(whole < 0, -size).otherwise(size)


def point_from_ewkb(text: Column) -> Column:
    """(x, y) of a point in hexadecimal EWKB of either byte order; heights and measures are left out.

    NULL for a NULL, for other geometries and for texts that are no EWKB.
    """
    little = F.substr(text, F.lit(1), F.lit(2)) == "01"
    kind = F.conv(_bytes(text, 1, 4, little), 16, 10).cast("long")
    has = lambda flag: (kind.bitwiseAND(F.lit(flag)) != 0).cast("int")
    first = 5 + 4 * has(HAS_SRID)
    complete = F.length(text) == 2 * (first + 8 * (2 + has(HAS_Z) + has(HAS_M)))
    is_point = text.rlike("^0[01][0-9A-Fa-f]+$") & (kind.bitwiseAND(F.lit(~(HAS_Z | HAS_M | HAS_SRID) & 0xFFFFFFFF)) == POINT) & complete
    coordinate = lambda place: double_from_hex(_bytes(text, first + 8 * place, 8, little))
    return F.when(is_point, F.struct(coordinate(0).alias("x"), coordinate(1).alias("y")))
