WITH judged AS (
    SELECT dataset, actual_delayed AS y, predict_delay AS said, delay_probability AS score FROM ${predictions}
    WHERE epoch = 'hist' AND dataset IS NOT NULL AND actual_delayed IN (0, 1) AND predict_delay IN (0, 1)
), classes AS (
    SELECT dataset, class, count(*) FILTER (y = class) AS support, count(*) FILTER (y = class AND said = class) AS hits,
        hits / greatest(count(*) FILTER (said = class), 1) AS p, hits / greatest(support, 1) AS r,
            if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM judged) GROUP BY dataset, class
), ranks AS (
    SELECT dataset, y, rank() OVER (PARTITION BY dataset
        ORDER BY score) + (count(*) OVER (PARTITION BY dataset, score) - 1) / 2 AS mid_rank
    FROM judged WHERE score IS NOT NULL
), areas AS (SELECT dataset, (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS area
    FROM ranks GROUP BY ALL)
SELECT dataset, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
    sum(class * p) AS delayed_precision, sum(class * r) AS delayed_recall, sum(class * f) AS delayed_f1,
    sum(support * p) / n_rows AS weighted_precision, sum(support * r) / n_rows AS weighted_recall,
        sum(support * f) / n_rows AS weighted_f1,
    avg(f) AS macro_f1, min(area) AS roc_auc
FROM classes LEFT JOIN areas USING (dataset) GROUP BY dataset
