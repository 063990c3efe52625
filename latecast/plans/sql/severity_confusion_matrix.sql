SELECT dataset, cell // 4 AS actual_severity, cell % 4 AS predicted_severity,
    count(*) FILTER (4 * actual + predicted = cell) AS n_rows
FROM (SELECT *, unnest(range(16)) AS cell FROM ${severities}) GROUP BY dataset, cell
