-- Each SKU's share of its shop's paid money and its rank inside the shop.
WITH current_orders AS (
    SELECT order_id, shop_id, sku_id, user_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           creator_level, original_price, deal_price, coalesce(quantity, 1) AS quantity,
           coalesce(merchant_discount, 0::DECIMAL(10,2)) AS merchant_discount,
           coalesce(platform_subsidy, 0::DECIMAL(10,2)) AS platform_subsidy,
           user_pay, pay_time, writeoff_status, writeoff_time,
           coalesce(writeoff_gmv, 0::DECIMAL(10,2)) AS writeoff_gmv,
           refund_status, refund_time,
           coalesce(refund_amount, 0::DECIMAL(10,2)) AS refund_amount,
           refund_reason, created_at, CAST(pay_time AS DATE) AS dt
    FROM voucher_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) = 1
),
per_sku AS (SELECT shop_id, sku_id, CAST(sum(user_pay) AS DECIMAL(18,2)) AS sku_pay_gmv FROM current_orders GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(sku_pay_gmv) OVER (PARTITION BY shop_id) AS DECIMAL(18,2)) AS shop_pay_gmv FROM per_sku)
SELECT shop_id, sku_id, sku_pay_gmv, shop_pay_gmv, CAST(CASE WHEN CAST(round(shop_pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(sku_pay_gmv * 100) AS HUGEINT)) * sign(CAST(round(shop_pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(sku_pay_gmv * 100) AS HUGEINT) * 1000000) + abs(CAST(round(shop_pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(shop_pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS share,
       CAST(rank() OVER (PARTITION BY shop_id ORDER BY sku_pay_gmv DESC) AS BIGINT) AS sku_rank
FROM t ORDER BY shop_id, sku_rank, sku_id
