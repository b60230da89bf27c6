-- standalone
SELECT r.request_id,
       strftime(CAST(to_timestamp(floor(epoch(r.requested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) - 1, '%Y%m%d') AS default_date,
       strftime(CAST(to_timestamp(floor(epoch(r.requested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)
                - CAST(j.total_days + 1 AS INTEGER), '%Y%m%d') AS expire_date
FROM run_requests r LEFT JOIN job_settings j ON r.job_name = j.job_name
