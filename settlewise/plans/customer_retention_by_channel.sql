-- New customers by week and channel of their first order, and how many buy in each later week.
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
known AS (SELECT *, CAST(date_trunc('week', dt) AS DATE) AS week FROM current_orders WHERE user_id IS NOT NULL),
firsts AS (
    SELECT user_id, week AS cohort_week, channel FROM known
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pay_time, order_id) = 1
),
cohorts AS (
    SELECT cohort_week, channel, count(*) AS customers,
           unnest(generate_series(0, (SELECT max(week) FROM known) - cohort_week, 7)) // 7 AS weeks_since
    FROM firsts GROUP BY cohort_week, channel
),
active AS (
    SELECT cohort_week, f.channel, (week - cohort_week) // 7 AS weeks_since, count(DISTINCT user_id) AS active_customers
    FROM firsts f JOIN known k USING (user_id) GROUP BY ALL
)
SELECT cohort_week, channel, CAST(weeks_since AS INTEGER) AS weeks_since, customers,
       coalesce(active_customers, 0) AS active_customers,
       CAST(CAST((2 * coalesce(active_customers, 0) * 10000 + customers) // (2 * customers) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) AS retention
FROM cohorts LEFT JOIN active USING (cohort_week, channel, weeks_since)
