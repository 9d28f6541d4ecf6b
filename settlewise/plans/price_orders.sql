-- Price split recomputed from SKU terms and the sale calendar.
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
origin AS (SELECT min(dt) AS d0 FROM current_orders),
skus AS (
    SELECT k.sku_id, k.merchant_discount_rate, k.is_activity_sku,
           CAST(coalesce(k.platform_subsidy_cap, round(k.original_price * 0.10, 2)) AS DECIMAL(10,2)) AS cap
    FROM sku k
),
priced AS (
    SELECT o.order_id, o.deal_price * o.quantity AS gross,
           round(o.deal_price * o.quantity * coalesce(k.merchant_discount_rate, 0), 2) AS md,
           round(CASE WHEN k.is_activity_sku = 1 AND ((o.dt - d0) % 30 + 30) % 30 < 7 THEN k.cap * o.quantity
                      ELSE least(greatest(o.platform_subsidy, 0), k.cap * o.quantity) END, 2) AS ps
    FROM current_orders o JOIN skus k ON o.sku_id = k.sku_id, origin
)
SELECT order_id, CAST(md AS DECIMAL(10,2)) AS merchant_discount, CAST(ps AS DECIMAL(10,2)) AS platform_subsidy,
       CAST(greatest(0.01, gross - md - ps) AS DECIMAL(10,2)) AS user_pay
FROM priced
