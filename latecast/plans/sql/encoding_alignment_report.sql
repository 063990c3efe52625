WITH trained AS (SELECT DISTINCT unnest(${indicator_names}) AS indicator FROM deliveries),
wanted AS (FROM (SELECT DISTINCT batch_date FROM daily_orders), trained),
seen AS (SELECT *, count(*) AS n FROM (SELECT batch_date, unnest(${indicator_names}) AS indicator FROM daily_orders)
    GROUP BY ALL)
SELECT batch_date, indicator, if(n IS NULL, 'missing', 'extra') AS status, coalesce(n, 0) AS n_rows
FROM wanted FULL JOIN seen USING (batch_date, indicator)
WHERE indicator IS NOT NULL AND (n IS NULL OR wanted.indicator IS NULL)
