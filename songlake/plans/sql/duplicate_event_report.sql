-- Groups of identical log rows delivered two or more times.
SELECT ts, userId, sessionId, itemInSession, page, copies
FROM (SELECT *, count(*) AS copies FROM log_events GROUP BY ALL) WHERE copies >= 2
