-- The four metrics of `grouped` for each grp in `listed`, also for those without records.
SELECT
    grp, coalesce(requests, 0) AS requests, mfip_value, mfip_count, lfip_value, lfip_count,
    coalesce(eps_max, 0) AS eps_max, coalesce(eps_mean, 0) AS eps_mean, coalesce(eps_min, 0) AS eps_min,
    coalesce(bytes_count, 0) AS bytes_count
FROM listed LEFT JOIN {{metrics_by_group}} USING (grp)
