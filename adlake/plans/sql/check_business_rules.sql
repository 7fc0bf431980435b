-- reads: unified
SELECT rule, CAST(failures AS BIGINT) AS failures FROM (
  SELECT count(*) FILTER (WHERE NOT (clicks <= impressions)) AS "clicks <= impressions",
         count(*) FILTER (WHERE NOT (conversions <= clicks)) AS "conversions <= clicks",
         count(*) FILTER (WHERE NOT (video_views <= impressions)) AS "video_views <= impressions",
         count(*) FILTER (WHERE NOT (reach <= impressions)) AS "reach <= impressions",
         count(*) FILTER (WHERE NOT (video_watch_25 <= video_views)) AS "video_watch_25 <= video_views",
         count(*) FILTER (WHERE NOT (video_watch_25 >= video_watch_50)) AS "video_watch_25 >= video_watch_50",
         count(*) FILTER (WHERE NOT (video_watch_50 >= video_watch_75)) AS "video_watch_50 >= video_watch_75",
         count(*) FILTER (WHERE NOT (video_watch_75 >= video_watch_100)) AS "video_watch_75 >= video_watch_100"
  FROM unified
) UNPIVOT (failures FOR rule IN (COLUMNS(*)))
