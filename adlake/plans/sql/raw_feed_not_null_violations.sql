SELECT 'facebook' AS feed, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_rows FROM raw_facebook_ads
UNION ALL SELECT 'facebook', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM raw_facebook_ads
UNION ALL SELECT 'facebook', 'ad_set_id', count(*) FILTER (WHERE ad_set_id IS NULL) FROM raw_facebook_ads
UNION ALL SELECT 'google', 'date', count(*) FILTER (WHERE date IS NULL) FROM raw_google_ads
UNION ALL SELECT 'google', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM raw_google_ads
UNION ALL SELECT 'google', 'ad_group_id', count(*) FILTER (WHERE ad_group_id IS NULL) FROM raw_google_ads
UNION ALL SELECT 'tiktok', 'date', count(*) FILTER (WHERE date IS NULL) FROM raw_tiktok_ads
UNION ALL SELECT 'tiktok', 'campaign_id', count(*) FILTER (WHERE campaign_id IS NULL) FROM raw_tiktok_ads
UNION ALL SELECT 'tiktok', 'adgroup_id', count(*) FILTER (WHERE adgroup_id IS NULL) FROM raw_tiktok_ads
