-- reads: unified
SELECT md5(platform) AS platform_key, platform,
       CASE platform WHEN 'google' THEN 'Search' WHEN 'facebook' THEN 'Social' WHEN 'tiktok' THEN 'Social' END AS platform_category,
       platform IN ('facebook', 'tiktok') AS is_video_platform,
       platform = 'google' AS reports_revenue
FROM (SELECT DISTINCT platform FROM unified)
