-- The order export cast to its declared schema.
SELECT * FROM voucher_order
