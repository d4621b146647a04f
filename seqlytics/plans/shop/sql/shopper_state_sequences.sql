-- uses: buyer_days
SELECT user_id, first_purchase_date,
       list(CASE WHEN viewed AND bought THEN 'browse_to_purchase'
                 WHEN viewed AND (carted OR marked) THEN 'browse_to_add_to_consider'
                 WHEN viewed THEN 'browse'
                 WHEN bought THEN 'directly_purchase'
                 WHEN carted OR marked THEN 'directly_add_to_consider'
                 ELSE 'no_browse' END ORDER BY on_date) AS states,
       list(categories ORDER BY on_date) AS categories
FROM buyer_days GROUP BY user_id, first_purchase_date
