"""Column expressions shared by the operators (rounding, safe division, hashing, flags)."""

from basketlens.functions.core import (
    RETURN_STATUSES,
    is_return,
    missing_as_null,
    round_half_even,
    safe_ratio,
    seeded_hash,
    weekend_flag,
)
