-- Redemption and refund rates per channel as ratios of sums.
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
g AS (SELECT channel, CAST(sum(user_pay) AS DECIMAL(18,2)) AS sum_user_pay, sum(writeoff_gmv) AS w, sum(refund_amount) AS r
      FROM current_orders GROUP BY 1)
SELECT channel, sum_user_pay, CAST(CASE WHEN CAST(round(sum_user_pay * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(w * 100) AS HUGEINT)) * sign(CAST(round(sum_user_pay * 100) AS HUGEINT)) * ((2 * abs(CAST(round(w * 100) AS HUGEINT) * 1000000) + abs(CAST(round(sum_user_pay * 100) AS HUGEINT))) // (2 * abs(CAST(round(sum_user_pay * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(w * 100) AS HUGEINT)) * sign(CAST(round(sum_user_pay * 100) AS HUGEINT)) * ((2 * abs(CAST(round(w * 100) AS HUGEINT) * 1000000) + abs(CAST(round(sum_user_pay * 100) AS HUGEINT))) // (2 * abs(CAST(round(sum_user_pay * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate, CAST(CASE WHEN CAST(round(sum_user_pay * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(r * 100) AS HUGEINT)) * sign(CAST(round(sum_user_pay * 100) AS HUGEINT)) * ((2 * abs(CAST(round(r * 100) AS HUGEINT) * 1000000) + abs(CAST(round(sum_user_pay * 100) AS HUGEINT))) // (2 * abs(CAST(round(sum_user_pay * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(r * 100) AS HUGEINT)) * sign(CAST(round(sum_user_pay * 100) AS HUGEINT)) * ((2 * abs(CAST(round(r * 100) AS HUGEINT) * 1000000) + abs(CAST(round(sum_user_pay * 100) AS HUGEINT))) // (2 * abs(CAST(round(sum_user_pay * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS refund_rate FROM g
