SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_key, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter
FROM rating_days
