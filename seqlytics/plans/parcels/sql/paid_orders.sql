SELECT DISTINCT *,
       CASE WHEN strftime(try_strptime(pay_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = pay_timestamp
            THEN try_strptime(pay_timestamp, '%Y-%m-%d %H:%M:%S') END AS paid_at,
       [string_split(entry, ':') FOR entry IN string_split(coalesce(item_det_info, ''), ';')
        IF regexp_full_match(entry, '\d{1,18}:\d{1,9}:\d+(\.\d+)?')] AS entries
FROM parcel_orders
