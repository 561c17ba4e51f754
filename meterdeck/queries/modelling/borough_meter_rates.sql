WITH moments AS (
    SELECT borough, count(*) AS trip_count, avg(y) AS y0, avg(d) AS d0, avg(m) AS m0, var_pop(d) AS dd,
        var_pop(m) AS mm, covar_pop(d, m) AS dm, covar_pop(d, y) AS dy, covar_pop(m, y) AS my
    FROM (SELECT borough, fare_amount AS y, trip_distance AS d, trip_duration_mins AS m FROM located_trips)
    GROUP BY borough
), fits AS (
    SELECT *, if(trip_count >= 10 AND dd * mm - dm * dm > 1e-11 * dd * mm, dd * mm - dm * dm, NULL) AS determinant,
        (dy * mm - my * dm) / determinant AS per_mile, (my * dd - dy * dm) / determinant AS per_minute
    FROM moments
)
SELECT borough, unnest(['base', 'per_mile', 'per_minute']) AS term, trip_count,
    unnest([3.00, 2.50, 0.50]::DOUBLE[]) AS published_rate,
    unnest([y0 - per_mile * d0 - per_minute * m0, per_mile, per_minute]) AS learned_rate
FROM fits
