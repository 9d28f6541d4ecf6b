-- First arrivals per pay date, split into on-time and late loads.
WITH first AS (
    SELECT order_id, CAST(pay_time AS DATE) AS dt,
           (epoch_us(created_at) - epoch_us(CAST(pay_time AS TIMESTAMPTZ))) / 3600000000.0 AS delay_hours
    FROM voucher_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at) = 1
)
SELECT dt, CAST(count(DISTINCT order_id) FILTER (WHERE delay_hours <= 72) AS BIGINT) AS on_time_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE delay_hours > 72) AS BIGINT) AS late_orders,
       CAST(max(delay_hours) AS DOUBLE) AS max_delay_hours
FROM first GROUP BY dt ORDER BY dt
