-- Weekly discount and subsidy cost per shop.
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
g AS (SELECT shop_id, dt - CAST(isodow(dt) - 1 AS INTEGER) AS week_start, CAST(count(*) AS BIGINT) AS orders,
             CAST(sum(deal_price * quantity) AS DECIMAL(18,2)) AS gross_value,
             CAST(sum(merchant_discount) AS DECIMAL(18,2)) AS merchant_discount,
             CAST(sum(platform_subsidy) AS DECIMAL(18,2)) AS platform_subsidy,
             CAST(sum(user_pay) AS DECIMAL(18,2)) AS user_pay
      FROM current_orders GROUP BY 1, 2)
SELECT shop_id, week_start, orders, gross_value, merchant_discount, platform_subsidy, user_pay,
       CAST(CASE WHEN CAST(round(gross_value * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(platform_subsidy * 100) AS HUGEINT)) * sign(CAST(round(gross_value * 100) AS HUGEINT)) * ((2 * abs(CAST(round(platform_subsidy * 100) AS HUGEINT) * 10000) + abs(CAST(round(gross_value * 100) AS HUGEINT))) // (2 * abs(CAST(round(gross_value * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS subsidy_rate, CAST(CASE WHEN CAST(round(gross_value * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(merchant_discount * 100) AS HUGEINT)) * sign(CAST(round(gross_value * 100) AS HUGEINT)) * ((2 * abs(CAST(round(merchant_discount * 100) AS HUGEINT) * 10000) + abs(CAST(round(gross_value * 100) AS HUGEINT))) // (2 * abs(CAST(round(gross_value * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS discount_rate
FROM g ORDER BY shop_id, week_start
