SELECT (cell // 24 + 1)::INT AS day_of_week, (cell % 24)::INT AS hour_of_day,
    count(fare_amount) AS trip_count, avg(fare_amount) AS avg_fare
FROM range(168) AS cells(cell)
LEFT JOIN clean_trips t ON cell = (isodow(tpep_pickup_datetime) - 1) * 24 + t.hour_of_day
GROUP BY cell
