"""IPv4 address parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
MAX_IPV4 = 4294967295


def ipv4_to_number(ip: Column) -> Column:
    """Fold a dotted IPv4 address into a bigint, ``a*2^24 + b*2^16 + c*2^8 + d``.

    The text must be exactly four dot-separated parts of one to three ASCII
    digits, each at most 255; leading zeros are allowed.  Anything else
    (padding, too few parts, IPv6, empty) gives null.
    """
    pieces = [F.substring_index(ip, ".", 1),
              F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
              F.substring_index(F.substring_index(ip, ".", 3), ".", -1),
              F.substring_index(ip, ".", -1)]
    octets = [p.try_cast("bigint") for p in pieces]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
              + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(ip.rlike(IPV4_SHAPE) & in_range, number)
