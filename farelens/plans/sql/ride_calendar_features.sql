SELECT
    ride_id,
    year(pickup_at)::INT AS year,
    month(pickup_at)::INT AS month,
    hour(pickup_at)::INT AS hour,
    (isodow(pickup_at) - 1)::INT AS day_of_week,
    dayname(pickup_at) AS day_name,
    pickup_at::DATE AS pickup_date,
    strftime(pickup_at, '%Y-%m-%d %H:%M:%S') AS pickup_text
FROM rides
