"""Incremental order export for e-commerce shop tables, built on Spark DataFrames.

The package turns the key/value tables of a shop database into enriched order
lines, skips what a ledger of earlier runs already handled, writes warehouse,
order-report and payments feeds per storefront, and records each run in the
ledger.  Every step is a DataFrame transformation; I/O sits at the edges in
``orderloom.sources``.
"""

from orderloom.profiles import CA, US, StoreProfile, profile_for

__all__ = ["CA", "US", "StoreProfile", "profile_for"]
