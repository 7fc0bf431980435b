-- reads: unified
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows, null_rows = 0 AS passed FROM (
  SELECT 0 AS ad_performance_key,
         count(*) FILTER (WHERE ad_date IS NULL) AS date_key,
         0 AS platform_key, 0 AS campaign_key,
         count(*) FILTER (WHERE impressions IS NULL) AS impressions,
         count(*) FILTER (WHERE clicks IS NULL) AS clicks,
         count(*) FILTER (WHERE conversions IS NULL) AS conversions,
         count(*) FILTER (WHERE spend IS NULL) AS spend,
         count(*) FILTER (WHERE ad_group_id IS NULL) AS ad_group_id,
         count(*) FILTER (WHERE ad_group_name IS NULL) AS ad_group_name
  FROM unified
) UNPIVOT (null_rows FOR column_name IN (COLUMNS(*)))
