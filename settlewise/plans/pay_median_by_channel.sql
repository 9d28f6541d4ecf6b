-- Exact median and mean customer payment per day and channel.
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
g AS (SELECT dt, channel, count(*) AS orders, median(CAST(round(user_pay * 100) AS HUGEINT)) AS m2, sum(user_pay) AS total
      FROM current_orders GROUP BY 1, 2)
SELECT dt, channel, CAST(orders AS BIGINT) AS orders,
       CAST(CAST(round(m2 * 10) AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS median_user_pay,
       CAST(CASE WHEN CAST(round(orders * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(total * 100) AS HUGEINT)) * sign(CAST(round(orders * 1) AS HUGEINT)) * ((2 * abs(CAST(round(total * 100) AS HUGEINT) * 10000) + abs(CAST(round(orders * 1) AS HUGEINT))) // (2 * abs(CAST(round(orders * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS mean_user_pay
FROM g ORDER BY dt, channel
