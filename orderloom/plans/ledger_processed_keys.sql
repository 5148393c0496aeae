-- Distinct (order, type) pairs marked processed in the ledger.
SELECT DISTINCT order_id, order_type FROM ledger WHERE processed = '1'
