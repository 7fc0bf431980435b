-- reads: unified
WITH f AS (
  SELECT impressions, clicks, conversions, spend, conversion_value,
         spend / NULLIF(CAST(clicks AS DOUBLE), 0) AS cpc,
         spend / NULLIF(CAST(impressions AS DOUBLE), 0) * 1000 AS cpm,
         spend / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
         conversion_value / NULLIF(spend, 0) AS roas,
         conversion_value / NULLIF(CAST(conversions AS DOUBLE), 0) AS aov,
         conversion_value / NULLIF(CAST(clicks AS DOUBLE), 0) AS revenue_per_click,
         spend / NULLIF(CAST(video_views AS DOUBLE), 0) AS cpv,
         reach, frequency,
         CAST(coalesce(likes, 0) + coalesce(shares, 0) + coalesce(comments, 0) AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS social_engagement_rate,
         CAST(clicks AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
         CAST(conversions AS DOUBLE) / NULLIF(CAST(clicks AS DOUBLE), 0) AS cvr,
         CAST(video_views AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS vtr,
         CAST(video_watch_25 AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS hook_rate,
         CAST(video_watch_100 AS DOUBLE) / NULLIF(CAST(video_watch_25 AS DOUBLE), 0) AS hold_rate,
         CAST(video_watch_100 AS DOUBLE) / NULLIF(CAST(video_views AS DOUBLE), 0) AS video_completion_rate,
         engagement_rate, search_impression_share, quality_score
  FROM unified
)
SELECT column_name, CAST(failures AS BIGINT) AS failures FROM (
  SELECT count(*) FILTER (WHERE impressions < 0) AS impressions,
         count(*) FILTER (WHERE clicks < 0) AS clicks,
         count(*) FILTER (WHERE conversions < 0) AS conversions,
         count(*) FILTER (WHERE spend < 0) AS spend,
         count(*) FILTER (WHERE conversion_value < 0) AS conversion_value,
         count(*) FILTER (WHERE cpc < 0) AS cpc, count(*) FILTER (WHERE cpm < 0) AS cpm,
         count(*) FILTER (WHERE cpa < 0) AS cpa, count(*) FILTER (WHERE roas < 0) AS roas,
         count(*) FILTER (WHERE aov < 0) AS aov, count(*) FILTER (WHERE revenue_per_click < 0) AS revenue_per_click,
         count(*) FILTER (WHERE cpv < 0) AS cpv, count(*) FILTER (WHERE reach < 0) AS reach,
         count(*) FILTER (WHERE frequency < 0) AS frequency,
         count(*) FILTER (WHERE social_engagement_rate < 0) AS social_engagement_rate,
         count(*) FILTER (WHERE NOT (ctr BETWEEN 0 AND 1)) AS ctr,
         count(*) FILTER (WHERE NOT (cvr BETWEEN 0 AND 1)) AS cvr,
         count(*) FILTER (WHERE NOT (vtr BETWEEN 0 AND 1)) AS vtr,
         count(*) FILTER (WHERE NOT (hook_rate BETWEEN 0 AND 1)) AS hook_rate,
         count(*) FILTER (WHERE NOT (hold_rate BETWEEN 0 AND 1)) AS hold_rate,
         count(*) FILTER (WHERE NOT (video_completion_rate BETWEEN 0 AND 1)) AS video_completion_rate,
         count(*) FILTER (WHERE NOT (engagement_rate BETWEEN 0 AND 1)) AS engagement_rate,
         count(*) FILTER (WHERE NOT (search_impression_share BETWEEN 0 AND 1)) AS search_impression_share,
         count(*) FILTER (WHERE NOT (quality_score BETWEEN 1 AND 10)) AS quality_score
  FROM f
) UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
