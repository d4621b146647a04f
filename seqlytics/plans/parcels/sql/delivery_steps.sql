SELECT DISTINCT *, try_strptime(step_time, '%Y-%m-%d %H:%M:%S') AS step_at
FROM parcel_steps
WHERE step_action IS NOT NULL AND strftime(try_strptime(step_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = step_time
