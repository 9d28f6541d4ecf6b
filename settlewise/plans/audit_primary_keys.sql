-- Primary-key violations of the five raw tables.
SELECT 'shop' AS "table", 'pk_shop_id' AS rule, CAST(coalesce(sum(CASE WHEN shop_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT) AS violations
FROM (SELECT shop_id, count(*) AS n FROM shop GROUP BY 1)
UNION ALL
SELECT 'sku', 'pk_sku_id', CAST(coalesce(sum(CASE WHEN sku_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT sku_id, count(*) AS n FROM sku GROUP BY 1)
UNION ALL
SELECT 'voucher_order', 'pk_order_id', CAST(coalesce(sum(CASE WHEN order_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT order_id, count(*) AS n FROM voucher_order GROUP BY 1)
UNION ALL
SELECT 'traffic_log', 'pk_log_id', CAST(coalesce(sum(CASE WHEN log_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT log_id, count(*) AS n FROM traffic_log GROUP BY 1)
UNION ALL
SELECT 'shop_metric', 'pk_stat_date_shop_id',
       CAST(coalesce(sum(CASE WHEN stat_date IS NULL OR shop_id IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT)
FROM (SELECT stat_date, shop_id, count(*) AS n FROM shop_metric GROUP BY 1, 2)
