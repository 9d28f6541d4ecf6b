-- Rows whose shop or SKU reference has no parent row.
SELECT 'sku' AS "table", 'fk_sku_shop' AS rule,
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) AS violations FROM sku
UNION ALL
SELECT 'voucher_order', 'fk_order_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM voucher_order
UNION ALL
SELECT 'voucher_order', 'fk_order_sku',
       CAST(count(*) FILTER (WHERE sku_id IS NULL OR sku_id NOT IN (SELECT sku_id FROM sku WHERE sku_id IS NOT NULL)) AS BIGINT) FROM voucher_order
UNION ALL
SELECT 'traffic_log', 'fk_traffic_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM traffic_log
UNION ALL
SELECT 'shop_metric', 'fk_metric_shop',
       CAST(count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop WHERE shop_id IS NOT NULL)) AS BIGINT) FROM shop_metric
