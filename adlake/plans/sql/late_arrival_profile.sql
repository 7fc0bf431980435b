WITH r AS (
  SELECT 'facebook' AS platform, date, loaded_at FROM raw_facebook_ads
  UNION ALL SELECT 'google', date, loaded_at FROM raw_google_ads
  UNION ALL SELECT 'tiktok', date, loaded_at FROM raw_tiktok_ads
)
SELECT platform, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE date IS NOT NULL GROUP BY ALL
