-- Progress of every agreement shop towards its redemption target.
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
daily AS (
    SELECT dt AS stat_date, shop_id,
           CAST(sum(user_pay) AS DECIMAL(18,2)) AS pay_gmv,
           CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv,
           CAST(sum(refund_amount) AS DECIMAL(18,2)) AS refund_amount
    FROM current_orders GROUP BY 1, 2
),
running AS (
    SELECT d.*, s.agreement_target AS target, s.agreement_rebate_rate AS rebate_rate,
           CAST(sum(d.writeoff_gmv) OVER (PARTITION BY d.shop_id ORDER BY d.stat_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cum_writeoff
    FROM daily d LEFT JOIN shops s ON d.shop_id = s.shop_id AND s.has_agreement = 1
),
crossing AS (
    SELECT *, min(CASE WHEN rebate_rate IS NOT NULL AND target > 0 AND cum_writeoff >= target THEN stat_date END)
                  OVER (PARTITION BY shop_id) AS first_day
    FROM running
),
parts AS (
    SELECT stat_date, shop_id, pay_gmv, writeoff_gmv, refund_amount, cum_writeoff, first_day,
           writeoff_gmv * 0.025 AS comm, writeoff_gmv * 0.006 AS fee,
           CASE WHEN stat_date = first_day THEN cum_writeoff * 0.025 * rebate_rate ELSE 0 END AS rebate
    FROM crossing
),
metric AS (
    SELECT stat_date, shop_id, pay_gmv, writeoff_gmv, refund_amount,
           CAST(round(comm, 2) AS DECIMAL(18,2)) AS commission,
           CAST(round(fee, 2) AS DECIMAL(18,2)) AS payment_fee,
           CAST(round(rebate, 2) AS DECIMAL(18,2)) AS rebate_amount,
           CAST(round(writeoff_gmv - comm - fee - refund_amount + rebate, 2) AS DECIMAL(18,2)) AS settlement_amount,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(writeoff_gmv * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate,
           CAST(CASE WHEN CAST(round(pay_gmv * 100) AS HUGEINT) = 0 THEN 0 ELSE CAST(CAST((sign(CAST(round(refund_amount * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv * 100) AS HUGEINT)) * ((2 * abs(CAST(round(refund_amount * 100) AS HUGEINT) * 10000) + abs(CAST(round(pay_gmv * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS refund_rate,
           cum_writeoff, first_day
    FROM parts
),
red AS (SELECT shop_id, sum(writeoff_gmv) AS cum FROM current_orders GROUP BY 1),
cross_rows AS (SELECT shop_id, stat_date, rebate_amount FROM metric WHERE stat_date = first_day)
SELECT s.shop_id, s.agreement_target, s.agreement_rebate_rate,
       CAST(coalesce(r.cum, 0) AS DECIMAL(18,2)) AS cum_writeoff_gmv,
       CAST(CASE WHEN CAST(round(s.agreement_target * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(coalesce(r.cum, 0) * 100) AS HUGEINT)) * sign(CAST(round(s.agreement_target * 100) AS HUGEINT)) * ((2 * abs(CAST(round(coalesce(r.cum, 0) * 100) AS HUGEINT) * 10000) + abs(CAST(round(s.agreement_target * 100) AS HUGEINT))) // (2 * abs(CAST(round(s.agreement_target * 100) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS attainment,
       c.stat_date AS crossing_date, c.rebate_amount
FROM shops s LEFT JOIN red r ON s.shop_id = r.shop_id LEFT JOIN cross_rows c ON s.shop_id = c.shop_id
WHERE s.has_agreement = 1 ORDER BY s.shop_id
