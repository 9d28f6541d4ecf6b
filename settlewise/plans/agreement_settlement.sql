-- Thirty-day settlement of shops with and without a rebate agreement.

WITH posted AS (
    SELECT stat_date, shop_id,
           coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
           coalesce(refund_amount, 0) AS refund_amount, coalesce(commission, 0) AS commission,
           coalesce(payment_fee, 0) AS payment_fee, coalesce(rebate_amount, 0) AS rebate_amount,
           coalesce(settlement_amount, 0) AS settlement_amount,
           coalesce(writeoff_rate, 0) AS writeoff_rate, coalesce(refund_rate, 0) AS refund_rate
    FROM shop_metric
    QUALIFY row_number() OVER (PARTITION BY stat_date, shop_id ORDER BY created_at DESC) = 1
),
shops AS (
    SELECT shop_id,
           coalesce(shop_name, district || biz_type || '店_' || CAST(shop_id AS VARCHAR)) AS shop_name,
           district, biz_type, avg_price, is_chain, has_agreement,
           CASE WHEN has_agreement = 1 THEN agreement_target END AS agreement_target,
           CASE WHEN has_agreement = 1 THEN agreement_rebate_rate END AS agreement_rebate_rate
    FROM shop
),
bounds AS (SELECT max(stat_date) - 29 AS lo, max(stat_date) AS hi FROM posted),
per_shop AS (
    SELECT shop_id,
           CAST(sum(pay_gmv) AS DECIMAL(18,2)) AS pay_gmv_30d,
           CAST(sum(writeoff_gmv) AS DECIMAL(18,2)) AS writeoff_gmv_30d,
           CAST(sum(refund_amount) AS DECIMAL(18,2)) AS refund_amount_30d,
           CAST(sum(commission) AS DECIMAL(18,2)) AS commission_30d,
           CAST(sum(payment_fee) AS DECIMAL(18,2)) AS payment_fee_30d,
           CAST(sum(rebate_amount) AS DECIMAL(18,2)) AS rebate_amount_30d,
           CAST(sum(settlement_amount) AS DECIMAL(18,2)) AS settlement_amount_30d
    FROM posted, bounds WHERE stat_date BETWEEN lo AND hi GROUP BY shop_id
),
seg AS (
    SELECT s.has_agreement AS has_agreement, count(*) AS shop_cnt,
           CAST(sum(p.pay_gmv_30d) AS DECIMAL(18,2)) AS pay_gmv_30d, CAST(sum(p.writeoff_gmv_30d) AS DECIMAL(18,2)) AS writeoff_gmv_30d, CAST(sum(p.refund_amount_30d) AS DECIMAL(18,2)) AS refund_amount_30d, CAST(sum(p.commission_30d) AS DECIMAL(18,2)) AS commission_30d, CAST(sum(p.payment_fee_30d) AS DECIMAL(18,2)) AS payment_fee_30d, CAST(sum(p.rebate_amount_30d) AS DECIMAL(18,2)) AS rebate_amount_30d, CAST(sum(p.settlement_amount_30d) AS DECIMAL(18,2)) AS settlement_amount_30d,
           sum(CASE WHEN s.agreement_target IS NOT NULL AND s.agreement_target <> 0 THEN (sign(CAST(round(p.pay_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(s.agreement_target * 100) AS HUGEINT)) * ((2 * abs(CAST(round(p.pay_gmv_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(s.agreement_target * 100) AS HUGEINT))) // (2 * abs(CAST(round(s.agreement_target * 100) AS HUGEINT))))) END) AS att_sum,
           count(*) FILTER (WHERE s.agreement_target IS NOT NULL AND s.agreement_target <> 0) AS att_n
    FROM per_shop p JOIN shops s ON p.shop_id = s.shop_id
    GROUP BY 1
)
SELECT has_agreement, CAST(shop_cnt AS BIGINT) AS shop_cnt, pay_gmv_30d, CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(writeoff_gmv_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS writeoff_rate_30d, rebate_amount_30d,
       CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(rebate_amount_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(rebate_amount_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(rebate_amount_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(rebate_amount_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS rebate_rate_by_gmv, settlement_amount_30d,
       CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round(settlement_amount_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(settlement_amount_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round(settlement_amount_30d * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round(settlement_amount_30d * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS settlement_rate_by_gmv,
       CAST(CASE WHEN CAST(round(pay_gmv_30d * 100) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((sign(CAST(round((commission_30d + payment_fee_30d - rebate_amount_30d) * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round((commission_30d + payment_fee_30d - rebate_amount_30d) * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) * ((abs((sign(CAST(round((commission_30d + payment_fee_30d - rebate_amount_30d) * 100) AS HUGEINT)) * sign(CAST(round(pay_gmv_30d * 100) AS HUGEINT)) * ((2 * abs(CAST(round((commission_30d + payment_fee_30d - rebate_amount_30d) * 100) AS HUGEINT) * 1000000) + abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT))) // (2 * abs(CAST(round(pay_gmv_30d * 100) AS HUGEINT)))))) + 50) // 100)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS platform_take_rate,
       CASE WHEN att_n = 0 THEN NULL ELSE
            CAST(CAST((sign((sign(CAST(round(att_sum * 1) AS HUGEINT)) * sign(CAST(round(att_n * 1) AS HUGEINT)) * ((2 * abs(CAST(round(att_sum * 1) AS HUGEINT) * 10000) + abs(CAST(round(att_n * 1) AS HUGEINT))) // (2 * abs(CAST(round(att_n * 1) AS HUGEINT)))))) * ((abs((sign(CAST(round(att_sum * 1) AS HUGEINT)) * sign(CAST(round(att_n * 1) AS HUGEINT)) * ((2 * abs(CAST(round(att_sum * 1) AS HUGEINT) * 10000) + abs(CAST(round(att_n * 1) AS HUGEINT))) // (2 * abs(CAST(round(att_n * 1) AS HUGEINT)))))) + 500000) // 1000000)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS avg_target_attainment
FROM seg
ORDER BY pay_gmv_30d DESC, has_agreement NULLS FIRST
