-- reads: unified
SELECT 'int_ads_unified' AS relation, platform AS value, CAST(count(*) AS BIGINT) AS rows
FROM unified WHERE platform NOT IN ('facebook', 'google', 'tiktok') GROUP BY platform
