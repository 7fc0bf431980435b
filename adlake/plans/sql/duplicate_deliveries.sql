SELECT 'facebook' AS feed, date, campaign_id, ad_set_id AS ad_group_id, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_facebook_ads GROUP BY date, campaign_id, campaign_name, ad_set_id, ad_set_name, impressions, clicks, spend,
  conversions, video_views, engagement_rate, reach, frequency, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'google', date, campaign_id, ad_group_id, loaded_at, CAST(count(*) AS BIGINT)
FROM raw_google_ads GROUP BY date, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions, clicks, cost,
  conversions, conversion_value, ctr, avg_cpc, quality_score, search_impression_share, loaded_at HAVING count(*) > 1
UNION ALL
SELECT 'tiktok', date, campaign_id, adgroup_id, loaded_at, CAST(count(*) AS BIGINT)
FROM raw_tiktok_ads GROUP BY date, campaign_id, campaign_name, adgroup_id, adgroup_name, impressions, clicks, cost, conversions,
  video_views, video_watch_25, video_watch_50, video_watch_75, video_watch_100, likes, shares, comments, loaded_at HAVING count(*) > 1
