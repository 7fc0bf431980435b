-- reads: unified
SELECT
  md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                     coalesce(CAST(ad_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                     coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(ad_group_id, '_dbt_utils_surrogate_key_null_'))) AS ad_performance_key,
  CAST(strftime(ad_date, '%Y%m%d') AS INTEGER) AS date_key,
  md5(coalesce(platform, '_dbt_utils_surrogate_key_null_')) AS platform_key,
  md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                     coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS campaign_key,
  ad_group_id, ad_group_name, impressions, clicks, spend, conversions, conversion_value,
  CAST(clicks AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
  spend / NULLIF(CAST(clicks AS DOUBLE), 0) AS cpc,
  spend / NULLIF(CAST(impressions AS DOUBLE), 0) * 1000 AS cpm,
  CAST(conversions AS DOUBLE) / NULLIF(CAST(clicks AS DOUBLE), 0) AS cvr,
  spend / NULLIF(CAST(conversions AS DOUBLE), 0) AS cpa,
  conversion_value / NULLIF(spend, 0) AS roas,
  conversion_value / NULLIF(CAST(conversions AS DOUBLE), 0) AS aov,
  conversion_value / NULLIF(CAST(clicks AS DOUBLE), 0) AS revenue_per_click,
  video_views,
  spend / NULLIF(CAST(video_views AS DOUBLE), 0) AS cpv,
  CAST(video_views AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS vtr,
  CAST(video_watch_25 AS DOUBLE) / NULLIF(CAST(impressions AS DOUBLE), 0) AS hook_rate,
  CAST(video_watch_100 AS DOUBLE) / NULLIF(CAST(video_watch_25 AS DOUBLE), 0) AS hold_rate,
  CAST(video_watch_25 AS DOUBLE) / NULLIF(CAST(video_views AS DOUBLE), 0) AS video_watch_25_rate,
  CAST(video_watch_50 AS DOUBLE) / NULLIF(CAST(video_views AS DOUBLE), 0) AS video_watch_50_rate,
  CAST(video_watch_75 AS DOUBLE) / NULLIF(CAST(video_views AS DOUBLE), 0) AS video_watch_75_rate,
  CAST(video_watch_100 AS DOUBLE) / NULLIF(CAST(video_views AS DOUBLE), 0) AS video_completion_rate,
  reach, frequency, engagement_rate,
  CAST(coalesce(likes, 0) + coalesce(shares, 0) + coalesce(comments, 0) AS DOUBLE)
    / NULLIF(CAST(impressions AS DOUBLE), 0) AS social_engagement_rate,
  video_watch_25, video_watch_50, video_watch_75, video_watch_100, likes, shares, comments,
  CAST(coalesce(likes, 0) + coalesce(shares, 0) + coalesce(comments, 0) AS BIGINT) AS social_engagements,
  quality_score, search_impression_share
FROM unified
