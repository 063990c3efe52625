WITH events AS ${parse_app_logs}
SELECT r.log_file, r.line_no, r.request_id,
    min(epoch(r.logged_at) - epoch(c.logged_at)) FILTER (c.tool = 'predict')::BIGINT AS predict_age_s,
    min(epoch(r.logged_at) - epoch(c.logged_at)) FILTER (c.tool = 'diagnose')::BIGINT AS diagnose_age_s,
    if(predict_age_s < 3600, if(diagnose_age_s < 3600, 'both_fresh', 'predict_fresh'), 'stale') AS freshness
FROM events r LEFT JOIN events c ON c.event = 'tool.call.completed' AND c.log_file = r.log_file
    AND c.logged_at <= r.logged_at
WHERE r.event = 'request.received' GROUP BY r.log_file, r.line_no, r.request_id
