/* The null percentage and the fill value, as text, of each column per batch of a table `decoded`. */
WITH cells AS (
    FROM (SELECT batch, COLUMNS(* EXCLUDE (batch, delayed))::VARCHAR FROM decoded)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (batch))))
), modes AS (
    SELECT batch, name, value FROM cells WHERE value IS NOT NULL GROUP BY batch, name, value
    QUALIFY row_number() OVER (
        PARTITION BY batch, name
        ORDER BY count(*) DESC, CASE WHEN name = 'delivery_rating' THEN value::DOUBLE END, value) = 1
), figures AS (
    SELECT batch, name, 100 * count_if(value IS NULL) / count(*) AS pct,
        avg(TRY_CAST(value AS DOUBLE)) AS mean, median(TRY_CAST(value AS DOUBLE)) AS middle
    FROM cells GROUP BY ALL
), plan AS (
    SELECT batch, name, pct, CASE
        WHEN pct > 20 THEN NULL
        WHEN name = 'slack_time' THEN mean::VARCHAR
        WHEN regexp_matches(name, '_(km|kg|cost|num)$') THEN middle::VARCHAR
        ELSE value END AS fill
    FROM figures LEFT JOIN modes USING (batch, name)
)
SELECT batch, map(list(name), list(pct)) AS pct, map(list(name), list(fill)) AS fill FROM plan GROUP BY batch
