-- Requests, 404 errors and error rate per platform and UTC month.
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown' WHEN contains(userAgent, 'iPhone') THEN 'iPhone' WHEN contains(userAgent, 'Windows') THEN 'Windows' WHEN contains(userAgent, 'Macintosh') THEN 'Mac' WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform, year(make_timestamp(ts * 1000))::INT AS year,
       month(make_timestamp(ts * 1000))::INT AS month, count(*) AS requests,
       count(*) FILTER (WHERE status = 404) AS errors,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM log_events GROUP BY 1, 2, 3
