-- reads: unified
SELECT campaign_id, CAST(count(DISTINCT platform) AS BIGINT) AS platform_count
FROM unified WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(DISTINCT platform) >= 2
