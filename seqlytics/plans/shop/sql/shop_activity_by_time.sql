-- uses: timed_events
SELECT time_unit, event_time[first_place:last_place] AS time_slot, shown_type AS event_type, count(*) AS event_count,
       count(DISTINCT user_id) AS users, count(DISTINCT coalesce(user_session, 'unknown')) AS sessions,
       count(DISTINCT product_id) AS products
FROM (SELECT *, unnest([event_type, '*']) AS shown_type FROM timed_events),
     (VALUES ('day', 1, 10), ('hour', 12, 13), ('day_hour', 1, 13)) units(time_unit, first_place, last_place)
GROUP BY 1, 2, 3
