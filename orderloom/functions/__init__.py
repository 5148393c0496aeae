"""Column expressions that read the shop's text values; all run JVM-side."""

from orderloom.functions.parse import (
    as_decimal,
    as_double,
    as_integer,
    as_timestamp,
    card_brand,
    cut_at_slash,
    first_role,
    is_decimal_text,
    is_integer_text,
    leading_int,
    number_text,
    plan_terms,
    strip_markers,
    tax_code,
    trimmed,
    unit_price,
)

__all__ = [
    "as_decimal", "as_double", "as_integer", "as_timestamp", "card_brand", "cut_at_slash", "first_role",
    "is_decimal_text", "is_integer_text", "leading_int", "number_text", "plan_terms",
    "strip_markers", "tax_code", "trimmed", "unit_price",
]
