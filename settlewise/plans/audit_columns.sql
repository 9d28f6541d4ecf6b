-- NOT NULL, length and domain violations of the raw tables.
SELECT 'shop' AS "table", 'shop_name not_null' AS rule, CAST(count(*) FILTER (WHERE shop_name IS NULL) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'shop_name max_len' AS rule, CAST(count(*) FILTER (WHERE length(shop_name) > 255) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'district max_len' AS rule, CAST(count(*) FILTER (WHERE length(district) > 50) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'shop' AS "table", 'biz_type max_len' AS rule, CAST(count(*) FILTER (WHERE length(biz_type) > 100) AS BIGINT) AS violations FROM shop
UNION ALL
SELECT 'sku' AS "table", 'sku_name not_null' AS rule, CAST(count(*) FILTER (WHERE sku_name IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'sku_type not_null' AS rule, CAST(count(*) FILTER (WHERE sku_type IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'category not_null' AS rule, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'sku' AS "table", 'sku_name max_len' AS rule, CAST(count(*) FILTER (WHERE length(sku_name) > 255) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'voucher_order' AS "table", 'quantity not_null' AS rule, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'refund_reason max_len' AS rule, CAST(count(*) FILTER (WHERE length(refund_reason) > 255) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'channel domain' AS rule, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('search', 'short_video', 'live')) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'account_type domain' AS rule, CAST(count(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('koc_creator', 'agency_official', 'merchant_self')) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'voucher_order' AS "table", 'creator_level domain' AS rule, CAST(count(*) FILTER (WHERE creator_level IS NOT NULL AND creator_level NOT BETWEEN 1 AND 8) AS BIGINT) AS violations FROM voucher_order
UNION ALL
SELECT 'traffic_log' AS "table", 'channel domain' AS rule, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('search', 'short_video', 'live')) AS BIGINT) AS violations FROM traffic_log
UNION ALL
SELECT 'traffic_log' AS "table", 'account_type domain' AS rule, CAST(count(*) FILTER (WHERE account_type IS NOT NULL AND account_type NOT IN ('koc_creator', 'agency_official', 'merchant_self')) AS BIGINT) AS violations FROM traffic_log
UNION ALL
SELECT 'traffic_log' AS "table", 'creator_level domain' AS rule, CAST(count(*) FILTER (WHERE creator_level IS NOT NULL AND creator_level NOT BETWEEN 1 AND 8) AS BIGINT) AS violations FROM traffic_log
