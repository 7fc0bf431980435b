-- reads: unified
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%b') AS month_name, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
       strftime(d, '%a') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT ad_date AS d FROM unified)
