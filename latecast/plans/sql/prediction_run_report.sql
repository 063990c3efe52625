WITH totals AS (
    SELECT batch_date, count(*) AS total_orders, count(*) FILTER (predict_delay = 1) AS total_delayed,
        ${half_even:1000 * total_delayed / total_orders} / 10 AS pct_delayed,
        count(*) FILTER (predict_delay = 1 AND predict_severity = 1) AS severity_short,
        count(*) FILTER (predict_delay = 1 AND predict_severity = 2) AS severity_medium,
        count(*) FILTER (predict_delay = 1 AND predict_severity = 3) AS severity_long
    FROM scored_deliveries WHERE epoch = 'daily' GROUP BY batch_date
), entries AS (
    SELECT batch_date, kind, name, count(*) AS n, ${half_even:1000 * count(*) / min(total_delayed)} / 10 AS pct
    FROM (UNPIVOT ${delayed_orders} ON region, weather_condition,
        delivery_partner INTO NAME kind VALUE name) JOIN totals USING (batch_date)
    GROUP BY batch_date, kind, name
), lists AS (SELECT batch_date, kind, list({'name': name, 'count': n, 'pct': pct} ORDER BY n DESC, name)[:5] AS top
    FROM entries GROUP BY ALL)
SELECT totals.*,
    coalesce(first(top) FILTER (kind = 'region'), []) AS top_regions,
    coalesce(first(top) FILTER (kind = 'weather_condition'), []) AS top_weather,
    coalesce(first(top) FILTER (kind = 'delivery_partner'), []) AS top_partners
FROM totals LEFT JOIN lists USING (batch_date) GROUP BY ALL
