"""DataFrame-to-DataFrame steps of the export: attribute pivots, lookups, lines, feeds, ledger rows."""
