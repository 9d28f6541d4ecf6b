-- Shop share of a channel's daily paid money, its rank and the lagged running share.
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
shops AS (
    SELECT shop_id,
           coalesce(shop_name, district || biz_type || '店_' || CAST(shop_id AS VARCHAR)) AS shop_name,
           district, biz_type, avg_price, is_chain, has_agreement,
           CASE WHEN has_agreement = 1 THEN agreement_target END AS agreement_target,
           CASE WHEN has_agreement = 1 THEN agreement_rebate_rate END AS agreement_rebate_rate
    FROM shop
),
per_shop AS (
    SELECT o.dt, o.channel, o.shop_id, s.shop_name, CAST(sum(o.user_pay) AS DECIMAL(18,2)) AS shop_pay_gmv
    FROM current_orders o JOIN shops s ON o.shop_id = s.shop_id GROUP BY 1, 2, 3, 4
),
shares AS (
    SELECT *, CAST(sum(shop_pay_gmv) OVER (PARTITION BY dt, channel) AS DECIMAL(18,2)) AS channel_pay_gmv
    FROM per_shop
),
rated AS (
    SELECT *, CAST(CASE WHEN CAST(round(channel_pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(shop_pay_gmv * 100) AS HUGEINT)) * sign(CAST(round(channel_pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(shop_pay_gmv * 100) AS HUGEINT) * 1000000) + abs(CAST(round(channel_pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(channel_pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.000001 AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS channel_gmv_share,
           rank() OVER (PARTITION BY dt, channel ORDER BY shop_pay_gmv DESC) AS channel_rank
    FROM shares
)
SELECT dt, channel, shop_id, shop_name, shop_pay_gmv, channel_pay_gmv, channel_gmv_share,
       CAST(channel_rank AS BIGINT) AS channel_rank,
       CAST(sum(channel_gmv_share) OVER (PARTITION BY dt, channel ORDER BY shop_pay_gmv DESC, shop_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 9 PRECEDING) AS DECIMAL(18,6)) AS top10_channel_gmv_share
FROM rated ORDER BY dt, channel, channel_rank, shop_id
