-- reads: unified
WITH dated AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY platform, ad_date, campaign_id, ad_group_id) AS last_load
  FROM unified WHERE ad_date IS NOT NULL
),
final AS (
  SELECT platform, ad_date, campaign_id, ad_group_id, max(CAST(spend AS DECIMAL(18,4))) AS spend, max(conversions) AS conversions,
         max(CAST(conversion_value AS DECIMAL(18,4))) AS conversion_value
  FROM dated WHERE loaded_at = last_load GROUP BY ALL
),
f AS (
  SELECT platform, year(ad_date) AS year, month(ad_date) AS month, sum(spend) AS spend, sum(conversions) AS conversions, sum(conversion_value) AS value
  FROM final GROUP BY ALL
),
r AS (
  SELECT platform, year(ad_date) AS year, month(ad_date) AS month, sum(CAST(spend AS DECIMAL(18,4))) AS spend, sum(conversions) AS conversions,
         sum(CAST(conversion_value AS DECIMAL(18,4))) AS value
  FROM dated GROUP BY ALL
)
SELECT platform, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(r.spend AS DOUBLE) AS reported_spend, CAST(f.spend AS DOUBLE) AS final_spend,
       CAST(r.conversions AS BIGINT) AS reported_conversions, CAST(f.conversions AS BIGINT) AS final_conversions,
       CAST(r.value AS DOUBLE) AS reported_conversion_value, CAST(f.value AS DOUBLE) AS final_conversion_value,
       CAST(r.spend AS DOUBLE) / NULLIF(CAST(r.conversions AS DOUBLE), 0) AS reported_cpa,
       CAST(f.spend AS DOUBLE) / NULLIF(CAST(f.conversions AS DOUBLE), 0) AS final_cpa
FROM r JOIN f USING (platform, year, month)
