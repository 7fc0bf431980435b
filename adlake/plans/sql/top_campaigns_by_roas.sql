-- reads: unified
WITH g AS (
  SELECT md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                            coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS campaign_key,
         platform, campaign_id, max(campaign_name) AS campaign_name,
         CAST(sum(CAST(spend AS DECIMAL(18,4))) AS DOUBLE) AS spend,
         CAST(sum(CAST(conversion_value AS DECIMAL(18,4))) AS DOUBLE) AS conversion_value
  FROM unified GROUP BY platform, campaign_id
), r AS (
  SELECT *, conversion_value / NULLIF(spend, 0) AS roas FROM g
)
SELECT CAST(row_number() OVER (ORDER BY roas DESC, campaign_key) AS INTEGER) AS rank,
       campaign_key, platform, campaign_id, campaign_name, spend, conversion_value, roas
FROM r WHERE roas IS NOT NULL
ORDER BY roas DESC, campaign_key LIMIT 10
