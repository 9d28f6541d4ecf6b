-- Orders, paid money and redemption rate by customer-payment band and channel.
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
g AS (SELECT CASE WHEN user_pay < 50 THEN '<50' WHEN user_pay < 100 THEN '50-99' WHEN user_pay < 200 THEN '100-199'
                  ELSE '>=200' END AS band, channel, CAST(count(*) AS BIGINT) AS orders,
             CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv, sum(writeoff_gmv) AS wo
      FROM current_orders GROUP BY 1, 2)
SELECT band, channel, orders, pay_gmv, CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(wo * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(wo * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate FROM g ORDER BY band, channel
