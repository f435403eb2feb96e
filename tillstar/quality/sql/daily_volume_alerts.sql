WITH days AS (
    SELECT channel_name,
           unnest(generate_series(min(t_dat), (SELECT max(t_dat) FROM facts), INTERVAL 1 DAY))::DATE
               AS t_dat
    FROM facts GROUP BY channel_name
), trading AS (
    SELECT channel_name, t_dat, count(*) AS units,
           median(count(*)) OVER (PARTITION BY channel_name, dayofweek(t_dat) ORDER BY t_dat
                                  ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS usual
    FROM facts GROUP BY channel_name, t_dat
), compared AS (
    SELECT channel_name, t_dat AS full_date, coalesce(units, 0) AS units,
           coalesce(last_value(usual IGNORE NULLS) OVER (alike ORDER BY t_dat),
                    last_value(usual IGNORE NULLS) OVER (alike ORDER BY t_dat DESC)) AS usual_units
    FROM days LEFT JOIN trading USING (channel_name, t_dat)
    WINDOW alike AS (PARTITION BY channel_name, dayofweek(t_dat))
)
SELECT *, CASE WHEN units = 0 THEN 'missing'
               WHEN units * 2 < usual_units THEN 'low'
               WHEN units > usual_units * 2 THEN 'high' END AS finding
FROM compared
WHERE finding IS NOT NULL AND (units - usual_units) ^ 2 > 9 * (usual_units + 1)
