WITH counts AS (
    SELECT dataset, delay_probability AS threshold, sum(actual_delayed) AS late, sum(1 - actual_delayed) AS punctual
        FROM ${predictions}
    WHERE epoch = 'hist' AND dataset IS NOT NULL AND actual_delayed IN (0, 1) AND delay_probability IS NOT NULL
        GROUP BY ALL
)
SELECT dataset, threshold, (sum(late) OVER falling)::BIGINT AS true_positives,
    (sum(punctual) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(late) OVER whole, 0) AS tpr,
        false_positives / nullif(sum(punctual) OVER whole, 0) AS fpr
FROM counts WINDOW whole AS (PARTITION BY dataset), falling AS (PARTITION BY dataset ORDER BY threshold DESC)
