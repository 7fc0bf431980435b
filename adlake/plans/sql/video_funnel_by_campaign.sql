WITH g AS (
  SELECT campaign_id,
         CAST(sum(video_views) AS BIGINT) AS video_views, CAST(sum(video_watch_25) AS BIGINT) AS video_watch_25,
         CAST(sum(video_watch_50) AS BIGINT) AS video_watch_50, CAST(sum(video_watch_75) AS BIGINT) AS video_watch_75,
         CAST(sum(video_watch_100) AS BIGINT) AS video_watch_100
  FROM raw_tiktok_ads GROUP BY campaign_id
)
SELECT *,
       video_watch_25 / NULLIF(CAST(video_views AS DOUBLE), 0) AS rate_25,
       video_watch_50 / NULLIF(CAST(video_views AS DOUBLE), 0) AS rate_50,
       video_watch_75 / NULLIF(CAST(video_views AS DOUBLE), 0) AS rate_75,
       video_watch_100 / NULLIF(CAST(video_views AS DOUBLE), 0) AS rate_100
FROM g
