-- reads: unified
WITH dated AS (SELECT * FROM unified WHERE ad_date IS NOT NULL),
totals AS (
  SELECT 'all' AS scope, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(CAST(spend AS DECIMAL(18,4))) AS spend,
         sum(conversions) AS conversions, sum(CAST(conversion_value AS DECIMAL(18,4))) AS conversion_value FROM unified
  UNION ALL
  SELECT 'dated', sum(impressions), sum(clicks), sum(CAST(spend AS DECIMAL(18,4))), sum(conversions),
         sum(CAST(conversion_value AS DECIMAL(18,4))) FROM dated
),
long AS (
  SELECT scope, unnest(['impressions', 'clicks', 'spend', 'conversions', 'conversion_value']) AS measure,
         unnest([CAST(impressions AS DECIMAL(38,4)), CAST(clicks AS DECIMAL(38,4)), CAST(spend AS DECIMAL(38,4)),
                 CAST(conversions AS DECIMAL(38,4)), CAST(conversion_value AS DECIMAL(38,4))]) AS total
  FROM totals
),
marts AS (SELECT unnest(['agg_overall', 'agg_platform', 'agg_platform_day', 'agg_campaign', 'agg_objective']) AS rollup)
SELECT rollup, f.measure, f.total AS fact_total, r.total AS rollup_total, f.total - r.total AS difference,
       f.total IS NOT DISTINCT FROM r.total AS passed
FROM marts
JOIN long f ON f.scope = 'all'
JOIN long r ON r.measure = f.measure AND r.scope = CASE WHEN rollup = 'agg_platform_day' THEN 'dated' ELSE 'all' END
