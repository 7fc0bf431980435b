-- reads: unified
SELECT 'fct_ad_performance' AS relation, key_value, CAST(count(*) AS BIGINT) AS occurrences FROM (
  SELECT md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                            coalesce(CAST(ad_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                            coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'),
                            coalesce(ad_group_id, '_dbt_utils_surrogate_key_null_'))) AS key_value
  FROM unified
) GROUP BY key_value HAVING count(*) > 1
UNION ALL
SELECT 'dim_campaign', key_value, CAST(count(*) AS BIGINT) FROM (
  SELECT md5(concat_ws('-', coalesce(platform, '_dbt_utils_surrogate_key_null_'),
                            coalesce(campaign_id, '_dbt_utils_surrogate_key_null_'))) AS key_value
  FROM (SELECT DISTINCT platform, campaign_id FROM unified)
) GROUP BY key_value HAVING count(*) > 1
