-- Clicks of the last 30 days and the orders they earned, by SKU.
WITH current_orders AS (
    SELECT order_id, shop_id, sku_id, user_id, user_pay, pay_time, writeoff_time, CAST(pay_time AS DATE) AS dt,
           coalesce(writeoff_gmv, 0::DECIMAL(10,2)) AS writeoff_gmv, coalesce(refund_amount, 0::DECIMAL(10,2)) AS refund_amount
    FROM voucher_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
),
click AS (SELECT DISTINCT ON (click_id) * FROM voucher_click),
credited AS (
    SELECT o.*, c.click_id, c.click_time, c.creator_id
    FROM current_orders o
    LEFT JOIN click c ON c.user_id = o.user_id AND c.sku_id = o.sku_id
        AND c.click_time <= o.pay_time AND c.click_time >= o.pay_time - INTERVAL 168 HOUR
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.click_time DESC NULLS LAST, c.click_id DESC) = 1
),
span AS (SELECT CAST(max(click_time) AS DATE) - 29 AS first_day FROM click),
looks AS (
    SELECT sku_id, count(*) AS clicks_30d, count(DISTINCT user_id) AS visitors_30d, count(*) FILTER (WHERE detail_view = 1) AS detail_views_30d
    FROM click, span WHERE click_time >= first_day GROUP BY sku_id
),
buys AS (
    SELECT sku_id, count(*) AS orders, count(writeoff_time) AS redeemed, sum(user_pay) AS pay
    FROM credited, span WHERE click_time >= first_day GROUP BY sku_id
)
SELECT sku_id, clicks_30d, visitors_30d, detail_views_30d, coalesce(orders, 0) AS orders_30d, coalesce(redeemed, 0) AS redeemed_orders_30d,
       CAST(coalesce(pay, 0) AS DECIMAL(18,2)) AS pay_gmv_30d,
       CAST(CAST((2 * detail_views_30d * 10000 + clicks_30d) // (2 * clicks_30d) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS detail_per_click,
       CAST(CAST((2 * coalesce(orders, 0) * 10000 + clicks_30d) // (2 * clicks_30d) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS order_per_click
FROM looks LEFT JOIN buys USING (sku_id)
ORDER BY sku_id
