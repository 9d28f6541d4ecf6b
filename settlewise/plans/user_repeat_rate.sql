-- Distinct buyers per shop and those with two or more orders.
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
u AS (SELECT shop_id, user_id, count(*) AS n FROM current_orders WHERE user_id IS NOT NULL GROUP BY 1, 2),
g AS (SELECT shop_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers FROM u GROUP BY 1)
SELECT shop_id, CAST(buyers AS BIGINT) AS buyers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       CAST(CASE WHEN CAST(round(buyers * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(repeat_buyers * 1) AS HUGEINT)) * sign(CAST(round(buyers * 1) AS HUGEINT)) * ((2 * abs(CAST(round(repeat_buyers * 1) AS HUGEINT) * 10000) + abs(CAST(round(buyers * 1) AS HUGEINT))) // (2 * abs(CAST(round(buyers * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS repeat_rate
FROM g ORDER BY shop_id
