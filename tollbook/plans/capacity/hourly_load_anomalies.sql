WITH counts AS (
    SELECT log_day, epoch_second // 3600 % 24 AS hour_of_day, count(*) AS n FROM {{dated_entries}} GROUP BY ALL
), hours AS (
    SELECT log_day, hour_of_day::INTEGER AS hour_of_day, coalesce(n, 0) AS requests, isodow(log_day) > 5 AS weekend
    FROM (SELECT log_day, unnest(range(24)) AS hour_of_day FROM (SELECT DISTINCT log_day FROM counts))
    LEFT JOIN counts USING (log_day, hour_of_day)
), medians AS (
    SELECT weekend, hour_of_day, list(requests ORDER BY requests)[(count(*) + 1) // 2] AS usual_requests
    FROM hours GROUP BY ALL
), usual AS (
    SELECT weekend, hour_of_day, usual_requests,
        list_sort(list(abs(requests - usual_requests)))[(count(*) + 1) // 2] AS usual_deviation
    FROM hours JOIN medians USING (weekend, hour_of_day) GROUP BY ALL
)
SELECT log_day, hour_of_day, requests, usual_requests, usual_deviation, CASE
    WHEN requests > usual_requests + 5 * greatest(usual_deviation, 1) THEN 'surge'
    WHEN requests < usual_requests - 5 * greatest(usual_deviation, 1) THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM hours JOIN usual USING (weekend, hour_of_day)
