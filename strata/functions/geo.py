"""IPv4 and geohash encodings as column expressions.

Both are pure arithmetic on the JVM.  The geohash quantises each coordinate
to an integer cell index and interleaves the bits; this equals the usual
bisection (a value on a cell's midpoint goes to the upper half) because the
cell edges are dyadic fractions that double arithmetic represents exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"([0-9]{1,3})"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Base-32 alphabet of the standard geohash.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def ipv4_to_long(ip: Column) -> Column:
    """Dotted-quad text to its 32-bit number; null unless exactly four numbers 0-255."""
    octets = [F.regexp_extract(ip, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    shaped = ip.rlike(_IPV4)
    in_range = F.greatest(*octets) <= 255
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(shaped & in_range, value)


def _cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    """Number of the cell that holds ``value``; the division may round across a cell's edge, which is put right."""
    width = span / (1 << bits)
    near = F.floor((value - F.lit(low)) / F.lit(width))
    edge = F.lit(low) + near * F.lit(width)
    index = near - (value < edge).cast("long") + (value >= edge + F.lit(width)).cast("long")
    return F.least(F.greatest(index, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def _spread(index: Column) -> Column:
    """The bits of ``index`` on every second place: its binary digits read as base 4."""
    return F.conv(F.conv(index.cast("string"), 10, 2), 4, 10).cast("long")


def geohash(lat: Column, lon: Column, length: int = 10) -> Column:
    """Standard geohash of ``(lat, lon)`` with ``length`` characters (longitude bit first), up to 12."""
    lon_bits, lat_bits = (5 * length + 1) // 2, 5 * length // 2
    lon_part, lat_part = _spread(_cell_index(lon, -180.0, 360.0, lon_bits)), _spread(_cell_index(lat, -90.0, 180.0, lat_bits))
    # the stream starts with a longitude bit, so with an odd length it also ends with one
    code = lon_part * 2 + lat_part if length % 2 == 0 else lon_part + lat_part * 2
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), length, "0")
    return F.when(lat.isNotNull() & lon.isNotNull(), F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", GEOHASH_ALPHABET))
