"""Code-to-label lookups expressed as literal maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip files and the companies they denote.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}


def vendor_name(vendor_id: Column | str) -> Column:
    """Vendor id to company name; any other code gives NULL."""
    c = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    m = F.create_map(*[x for k, v in VENDOR_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, c)
