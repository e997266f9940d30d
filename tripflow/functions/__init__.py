"""Column functions: casts, hashes, keys, calendar arithmetic and text tokens."""

from tripflow.functions.casts import lenient_int, strict_int, to_decimal, DECIMAL
from tripflow.functions.hashing import row_hash_hex, row_hash_binary, surrogate_key
from tripflow.functions.time import (
    duration_hours,
    duration_minutes,
    file_period,
    from_epoch_millis,
    from_epoch_seconds_floor,
    month_start,
    shift_years,
    to_epoch_millis,
)
from tripflow.functions.labels import vendor_name

__all__ = [
    "DECIMAL",
    "duration_hours",
    "duration_minutes",
    "file_period",
    "from_epoch_millis",
    "from_epoch_seconds_floor",
    "lenient_int",
    "month_start",
    "row_hash_binary",
    "row_hash_hex",
    "shift_years",
    "strict_int",
    "surrogate_key",
    "to_decimal",
    "to_epoch_millis",
    "vendor_name",
]
