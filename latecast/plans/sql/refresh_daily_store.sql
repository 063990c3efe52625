WITH loaded AS (
    SELECT 'append' AS if_exists, * FROM ${predictions}
    UNION ALL SELECT 'replace', * FROM ${predictions}
    WHERE epoch = 'hist' OR batch_date = (SELECT max(batch_date) FROM scored_deliveries WHERE epoch = 'daily')
)
SELECT if_exists, epoch, region, count(*) AS total_deliveries,
    count(*) FILTER (if(epoch = 'hist', actual_delayed, predict_delay) = 1) AS delayed_count,
    ${rate:[delayed_count, total_deliveries]} AS delay_rate
FROM loaded WHERE region IS NOT NULL GROUP BY if_exists, epoch, region
