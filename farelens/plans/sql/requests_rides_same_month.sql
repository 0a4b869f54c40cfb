SELECT
    q.rider_id,
    date_trunc('month', requested_at)::DATE AS month_start,
    request_id,
    accepted,
    ride_id,
    if(isnan(fare_usd), NULL, fare_usd) AS fare_usd
FROM ride_requests q
JOIN rides r
    ON q.rider_id = r.rider_id
    AND date_trunc('month', requested_at) = date_trunc('month', pickup_at)
