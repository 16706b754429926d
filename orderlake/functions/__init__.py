"""Column expressions: exact money sums, keys, flags, dates and JSON content hashes."""

from orderlake.functions.columns import (
    MONEY_SUM_TYPE,
    as_date_literal,
    days_between,
    lenient_date,
    lenient_timestamp,
    literal_contains,
    md5_text,
    money,
    money_avg,
    money_sum,
    money_sum_or_zero,
    norm_text,
    normalize_flag,
    round_half_even,
    safe_ratio,
    strict_iso_date,
    surrogate_key,
)
from orderlake.functions.json_content import (
    canonical_json,
    content_md5,
    is_json_object,
    parsed_variant,
    struct_content_md5,
)

__all__ = [
    "MONEY_SUM_TYPE",
    "as_date_literal",
    "canonical_json",
    "content_md5",
    "days_between",
    "is_json_object",
    "lenient_date",
    "lenient_timestamp",
    "literal_contains",
    "md5_text",
    "money",
    "money_avg",
    "money_sum",
    "money_sum_or_zero",
    "norm_text",
    "normalize_flag",
    "parsed_variant",
    "round_half_even",
    "safe_ratio",
    "strict_iso_date",
    "struct_content_md5",
    "surrogate_key",
]
