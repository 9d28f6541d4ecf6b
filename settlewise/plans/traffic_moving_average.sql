-- Seven-row moving averages of daily traffic per shop and channel.
WITH traffic AS (
    SELECT CAST(stat_hour AS DATE) AS stat_date, shop_id,
           lower(trim(channel)) AS channel, lower(trim(account_type)) AS account_type,
           max(creator_level) AS creator_level,
           CAST(coalesce(sum(exposure), 0) AS BIGINT) AS exposure,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(detail_views), 0) AS BIGINT) AS detail_views
    FROM (SELECT * FROM traffic_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingest_time) = 1)
    GROUP BY 1, 2, 3, 4
),
d AS (SELECT stat_date, shop_id, channel, CAST(sum(exposure) AS BIGINT) AS exposure, CAST(sum(clicks) AS BIGINT) AS clicks,
             CAST(sum(detail_views) AS BIGINT) AS detail_views FROM traffic GROUP BY 1, 2, 3)
SELECT stat_date, shop_id, channel, exposure, clicks, detail_views,
       avg(exposure) OVER (PARTITION BY shop_id, channel ORDER BY stat_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS exposure_ma7, avg(clicks) OVER (PARTITION BY shop_id, channel ORDER BY stat_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS clicks_ma7,
       avg(detail_views) OVER (PARTITION BY shop_id, channel ORDER BY stat_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS detail_views_ma7
FROM d ORDER BY shop_id, channel, stat_date
