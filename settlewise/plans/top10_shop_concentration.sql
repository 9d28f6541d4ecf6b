-- Share of each channel's daily paid money held by its ten largest shops.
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
per_shop AS (SELECT dt, channel, shop_id, sum(user_pay) AS gmv FROM current_orders GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY dt, channel ORDER BY gmv DESC, shop_id) AS pos FROM per_shop),
g AS (SELECT dt, channel, CAST(count(*) AS BIGINT) AS shop_cnt, CAST(sum(gmv) AS DECIMAL(18,2)) AS channel_pay_gmv,
             CAST(coalesce(sum(gmv) FILTER (WHERE pos <= 10), 0) AS DECIMAL(18,2)) AS top10_pay_gmv
      FROM ranked GROUP BY 1, 2)
SELECT dt, channel, shop_cnt, channel_pay_gmv, top10_pay_gmv, CAST(CASE WHEN CAST(round(channel_pay_gmv * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(top10_pay_gmv * 100) AS HUGEINT)) * sign(CAST(round(channel_pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(top10_pay_gmv * 100) AS HUGEINT) * 1000000) + abs(CAST(round(channel_pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(channel_pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS top10_share
FROM g ORDER BY dt, channel
