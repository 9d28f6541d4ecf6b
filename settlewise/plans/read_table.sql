-- The order export as stored.
SELECT * FROM voucher_order
