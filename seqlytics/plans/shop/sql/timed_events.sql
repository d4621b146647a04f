SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_ts
FROM shop_events
WHERE strftime(try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC'), '%Y-%m-%d %H:%M:%S UTC') = event_time
