"""Continuous export: order items arrive as a stream, the ledger is the only state."""
