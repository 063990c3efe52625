WITH ranges AS (SELECT column_name, min(value) AS low, max(value) AS high FROM ${measures} GROUP BY ALL),
bins AS (SELECT *, unnest(range(1, if(low = high, 2, 16))) AS bin FROM ranges),
binned AS (
    SELECT column_name, value, greatest(ceil(round(15 * (value - low) / nullif(high - low, 0), 9)), 1) AS bin
    FROM ${measures} JOIN ranges USING (column_name)
)
SELECT column_name, bins.bin, low + (bins.bin - 1) * (high - low) / 15 AS bin_low,
    low + bins.bin * (high - low) / 15 AS bin_high,
    count(value) AS n_values
FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY ALL
