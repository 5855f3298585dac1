"""Column-level rules used across the operators; all are built-in Spark expressions."""

from ledgerline.functions.rules import (
    clean_name,
    clean_phone,
    clean_price,
    is_blank_key,
    normalize_postal_code,
    parse_day_first,
    phone_extension,
    present_key,
    round_half_up,
    validate_email,
)
from ledgerline.functions.money import exact_sum, rounded_money_sum
from ledgerline.functions.names import normalize_column_name, normalize_columns

__all__ = [
    "clean_name",
    "clean_phone",
    "clean_price",
    "is_blank_key",
    "normalize_postal_code",
    "parse_day_first",
    "phone_extension",
    "present_key",
    "round_half_up",
    "validate_email",
    "exact_sum",
    "rounded_money_sum",
    "normalize_column_name",
]
