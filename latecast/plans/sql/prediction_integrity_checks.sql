WITH versions AS (SELECT epoch, delivery_id, count(*) AS n FROM (SELECT DISTINCT * FROM ${predictions}) GROUP BY ALL),
counts AS (
    SELECT epoch, count(delivery_id) AS n_rows, n_rows - count(DISTINCT delivery_id) AS repeated_id,
        count(DISTINCT delivery_id) FILTER (n > 1) AS conflicting_id,
        n_rows - count(*) FILTER (predict_delay IN (0, 1)) AS bad_flag,
        n_rows - count(*) FILTER (predict_severity IN (0, 1, 2, 3)) AS bad_severity,
        count(*) FILTER (predict_delay = 1 AND predict_severity = 0 OR predict_delay = 0
            AND predict_severity IN (1, 2, 3)) AS flag_severity_clash,
        count(*) FILTER (predict_severity IN (0, 1, 2, 3) AND predict_severity_label IS DISTINCT
            FROM ${label:predict_severity}) AS bad_label
    FROM ${predictions} JOIN versions USING (epoch, delivery_id)
        RIGHT JOIN (SELECT unnest(['hist', 'daily']) AS epoch) USING (epoch)
    GROUP BY epoch
)
SELECT epoch, check_name, n_rows, n_bad, n_rows > 0 AND n_bad = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (epoch, n_rows)) INTO NAME check_name VALUE n_bad)
