WITH classes AS (
    SELECT dataset, class, count(*) FILTER (actual = class) AS n, count(*) FILTER (actual = predicted) AS hits,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(n, 1) AS r,
            if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM ${severities}) GROUP BY dataset, class
)
SELECT dataset, ${label:class} AS class_name, p AS precision_score, r AS recall_score, f AS f1_score, n AS support
    FROM classes
UNION ALL SELECT dataset, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY dataset
UNION ALL SELECT dataset, 'weighted avg', sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f) / sum(n), sum(n)::BIGINT
    FROM classes GROUP BY dataset
