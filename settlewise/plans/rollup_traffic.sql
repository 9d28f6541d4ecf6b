-- Daily traffic grain from the raw log, each log_id once.
WITH traffic AS (
    SELECT CAST(stat_hour AS DATE) AS stat_date, shop_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           max(creator_level) AS creator_level,
           CAST(coalesce(sum(exposure), 0) AS BIGINT) AS exposure,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(detail_views), 0) AS BIGINT) AS detail_views
    FROM (SELECT * FROM traffic_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingest_time) = 1)
    GROUP BY 1, 2, 3, 4
)
SELECT stat_date, shop_id, channel, account_type, creator_level, exposure, clicks, detail_views FROM traffic
