SELECT * FROM (VALUES ('date_key', CAST(0 AS BIGINT)), ('platform_key', CAST(0 AS BIGINT)),
                      ('campaign_key', CAST(0 AS BIGINT)), ('dim_campaign.platform_key', CAST(0 AS BIGINT)))
       AS t(key_column, orphan_rows)
