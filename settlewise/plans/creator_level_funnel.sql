-- Short-video traffic funnel by creator level.
WITH once AS (SELECT * FROM traffic_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingest_time) = 1),
g AS (SELECT creator_level, CAST(coalesce(sum(exposure), 0) AS BIGINT) AS exposure, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
             CAST(coalesce(sum(detail_views), 0) AS BIGINT) AS detail_views
      FROM once WHERE lower(trim(channel)) = 'short_video' GROUP BY 1)
SELECT creator_level, exposure, clicks, detail_views, CAST(CASE WHEN CAST(round(exposure * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(clicks * 1) AS HUGEINT)) * sign(CAST(round(exposure * 1) AS HUGEINT)) * ((2 * abs(CAST(round(clicks * 1) AS HUGEINT) * 10000) + abs(CAST(round(exposure * 1) AS HUGEINT))) // (2 * abs(CAST(round(exposure * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS ctr,
       CAST(CASE WHEN CAST(round(clicks * 1) AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign(CAST(round(detail_views * 1) AS HUGEINT)) * sign(CAST(round(clicks * 1) AS HUGEINT)) * ((2 * abs(CAST(round(detail_views * 1) AS HUGEINT) * 10000) + abs(CAST(round(clicks * 1) AS HUGEINT))) // (2 * abs(CAST(round(clicks * 1) AS HUGEINT))))) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS DECIMAL(10,4)) AS detail_per_click
FROM g ORDER BY creator_level NULLS FIRST
