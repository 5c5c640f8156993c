-- One row per distinct log event.
SELECT DISTINCT * FROM log_events
