"""Store profiles: every rule that differs between storefronts is a setting here.

One pipeline serves all stores; a profile changes its constants, never its
code path.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

PAID_STATUSES = ("wc-completed", "wc-processing")


@dataclass(frozen=True)
class StoreProfile:
    store: str
    invoice_prefix: str
    # Item codes: prefer a non-empty variation SKU over the product SKU, and cut
    # SKUs at the first '/' (which starts the plan suffix such as '/3m+1').
    prefer_variation_sku: bool
    cut_sku_at_slash: bool
    # Order statuses whose lines reach the warehouse feed and the order report,
    # and those whose first line reaches the payments feed.
    feed_statuses: tuple[str, ...]
    payment_statuses: tuple[str, ...]
    # Packaging rows put on the pick list before the first line of each retail order.
    packaging_skus: tuple[str, ...]
    # Whether flat-rate shipping lines are left off the warehouse pick list.
    warehouse_drops_flat_shipping: bool
    # Warehouse layout: 'customer_number' (28 columns) or 'contact' (29 columns, e-mail and phone).
    warehouse_layout: str
    report_has_tax_code: bool
    bank_label: str
    # Whether plan lines open and advance subscription counters in the ledger.
    track_subscriptions: bool
    # Every shipping item is treated as flat rate (the shop's long-standing rule);
    # False applies the narrower test on the two flat-rate names.
    all_shipping_flat: bool = True
    # 'all' records every pending regular and shipping line, whatever its status;
    # 'exported' records only lines of orders whose status lets them reach a feed.
    ledger_scope: str = "all"
    # A run exports and commits only with at least this many pending lines.
    min_pending_lines: int = 2
    role_key: str = "wp_capabilities"
    wholesale_role: str = "wholesale_subscriber"
    ship_via: str = "upsground"

    def with_options(self, **changes) -> "StoreProfile":
        return replace(self, **changes)


US = StoreProfile(
    store="US",
    invoice_prefix="WUS-",
    prefer_variation_sku=True,
    cut_sku_at_slash=True,
    feed_statuses=PAID_STATUSES,
    payment_statuses=PAID_STATUSES,
    packaging_skus=("POSTCARD", "RETAIL-BOX"),
    warehouse_drops_flat_shipping=True,
    warehouse_layout="customer_number",
    report_has_tax_code=False,
    bank_label="BANK-US",
    track_subscriptions=True,
)

CA = StoreProfile(
    store="CA",
    invoice_prefix="WCA-",
    prefer_variation_sku=False,
    cut_sku_at_slash=False,
    feed_statuses=("wc-processing",),
    payment_statuses=PAID_STATUSES,
    packaging_skus=("RETAIL-BOX",),
    warehouse_drops_flat_shipping=False,
    warehouse_layout="contact",
    report_has_tax_code=True,
    bank_label="BANK-CA",
    track_subscriptions=False,
)

PROFILES = {"US": US, "CA": CA}


def profile_for(store: str) -> StoreProfile:
    return PROFILES[store.upper()]
