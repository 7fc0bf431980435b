SELECT 'facebook' AS platform, date AS ad_date, campaign_id, campaign_name,
       ad_set_id AS ad_group_id, ad_set_name AS ad_group_name,
       impressions, clicks, CAST(spend AS DOUBLE) AS spend, conversions,
       CAST(NULL AS DOUBLE) AS conversion_value, video_views, reach, frequency, engagement_rate,
       CAST(NULL AS BIGINT) AS video_watch_25, CAST(NULL AS BIGINT) AS video_watch_50,
       CAST(NULL AS BIGINT) AS video_watch_75, CAST(NULL AS BIGINT) AS video_watch_100,
       CAST(NULL AS BIGINT) AS likes, CAST(NULL AS BIGINT) AS shares, CAST(NULL AS BIGINT) AS comments,
       CAST(NULL AS BIGINT) AS quality_score, CAST(NULL AS DOUBLE) AS search_impression_share,
       loaded_at
FROM raw_facebook_ads
UNION ALL
SELECT 'google', date, campaign_id, campaign_name, ad_group_id, ad_group_name,
       impressions, clicks, CAST(cost AS DOUBLE), conversions,
       CAST(conversion_value AS DOUBLE), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       quality_score, search_impression_share, loaded_at
FROM raw_google_ads
UNION ALL
SELECT 'tiktok', date, campaign_id, campaign_name, adgroup_id, adgroup_name,
       impressions, clicks, CAST(cost AS DOUBLE), conversions,
       CAST(NULL AS DOUBLE), video_views, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       video_watch_25, video_watch_50, video_watch_75, video_watch_100, likes, shares, comments,
       CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), loaded_at
FROM raw_tiktok_ads
