SELECT
    local_day,
    brand,
    count(*) FILTER (NOT is_late) AS sightings,
    count(*) FILTER (NOT is_late AND sentiment = '긍정') AS positive,
    count(*) FILTER (NOT is_late AND sentiment = '부정') AS negative,
    count(*) FILTER (is_late) AS late
FROM (SELECT *, stored_at > run_ts + INTERVAL 48 HOUR AS is_late FROM mentions JOIN local_runs USING (run_id))
GROUP BY local_day, brand
