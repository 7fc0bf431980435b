-- reads: unified
SELECT platform, ad_date, campaign_id, ad_group_id, CAST(count(*) AS BIGINT) AS row_count
FROM unified GROUP BY platform, ad_date, campaign_id, ad_group_id HAVING count(*) > 1
