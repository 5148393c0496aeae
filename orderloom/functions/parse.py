"""Parsers for the shop's text values, written as built-in Spark expressions.

ANSI mode is on, so every conversion goes through a pattern check and
``try_cast``: malformed text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the export reads it: optional '-', digits with at most one '.',
# and digits on at least one side of the '.'.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer: optional '-' and digits only.
INTEGER_TEXT = r"^-?[0-9]+$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text without white space (spaces, tabs, line breaks) at either end."""
    return F.trim(_col(c), F.lit(" \t\n\r\x0b\f"))


def is_integer_text(c) -> Column:
    return trimmed(c).rlike(INTEGER_TEXT)


def is_decimal_text(c) -> Column:
    return trimmed(c).rlike(DECIMAL_TEXT)


def as_integer(c) -> Column:
    """Integer text, trimmed, as BIGINT; NULL when not an integer or out of range."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def as_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text, trimmed, as DECIMAL(precision, scale); NULL when not a number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def as_double(c) -> Column:
    """Decimal text, trimmed, as DOUBLE; NULL when not a number."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def as_timestamp(c) -> Column:
    """Text 'yyyy-MM-dd HH:mm:ss', trimmed, as wall-clock time; NULL when it is none."""
    t = trimmed(c)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def first_role(capabilities) -> Column:
    """First role of a serialised role map: the fifth ':' field, cut at ';', quotes removed.

    'a:1:{s:8:"customer";b:1;}' gives 'customer'; maps with fewer than five
    fields and NULL give ''.
    """
    field = F.split_part(_col(capabilities), F.lit(":"), F.lit(5))
    role = F.replace(F.split_part(field, F.lit(";"), F.lit(1)), F.lit('"'), F.lit(""))
    return F.coalesce(role, F.lit(""))


def tax_code(label) -> Column:
    """Third '-' field of a tax label ('CA-ON-HST-1' gives 'HST'), '' when it has fewer."""
    return F.split_part(_col(label), F.lit("-"), F.lit(3))


def strip_markers(sku) -> Column:
    """Remove every '-reg', then every '-sub', from a product SKU."""
    return F.replace(F.replace(_col(sku), F.lit("-reg"), F.lit("")), F.lit("-sub"), F.lit(""))


def cut_at_slash(sku) -> Column:
    """Cut a SKU before its first '/', unless that '/' is the first character or absent."""
    s = _col(sku)
    return F.when(F.instr(s, "/") > 1, F.substring_index(s, "/", 1)).otherwise(s)


def leading_int(text) -> Column:
    """Leading digits of a text as INT; 0 when there are none."""
    digits = F.regexp_extract(_col(text), r"^([0-9]+)", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def plan_terms(sku) -> Column:
    """Plan terms of a SKU '<code>/<months>m+<bonus>' as struct(months, bonus, order_qty).

    The segment between the first and second '/' is split at the first 'm+';
    each part contributes its leading digits, missing parts count as 0.
    """
    segment = F.split_part(_col(sku), F.lit("/"), F.lit(2))
    months = leading_int(F.split_part(segment, F.lit("m+"), F.lit(1)))
    bonus = leading_int(F.split_part(segment, F.lit("m+"), F.lit(2)))
    return F.struct(months.alias("months"), bonus.alias("bonus"), (months + bonus).alias("order_qty"))


def unit_price(line_total, qty) -> Column:
    """Line total over quantity as DOUBLE when the total is positive, else 0.

    NULL when the total is positive but the quantity is zero or not a number.
    """
    total, quantity = as_double(line_total), as_double(qty)
    return (F.when(total > 0, F.when(quantity != 0, total / quantity))
            .otherwise(F.lit(0.0)))


def number_text(x) -> Column:
    """A DOUBLE printed to 14 significant digits with trailing fractional zeros dropped.

    This is how the feeds have always shown computed prices: 100/3 prints as
    '33.333333333333', 25/2 as '12.5' and 30/1 as '30'.
    """
    raw = F.format_string("%.14g", _col(x))
    trimmed = F.regexp_replace(F.regexp_replace(raw, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(raw.contains("e") | raw.contains("E"), raw).otherwise(trimmed)


# Card brand labels by the lower-cased stored card type.
CARD_BRANDS = {
    "mc": "MasterCard",
    "mastercard": "MasterCard",
    "visa": "Visa",
    "amex": "American Express",
}


def card_brand(card_type) -> Column:
    """Brand label for a stored card type, case-insensitive; NULL when unknown."""
    lowered = F.lower(_col(card_type))
    expr = None
    for raw, label in CARD_BRANDS.items():
        expr = (F.when(lowered == raw, label) if expr is None
                else expr.when(lowered == raw, label))
    return expr
