-- uses: buyer_days
WITH parts AS (
    SELECT scheme, viewed,
           CASE WHEN scheme <> 'breadth' THEN 'browse'
                WHEN categories >= 3 THEN 'browse_many_categories' ELSE 'browse_few_categories' END AS browsing,
           CASE WHEN bought THEN 'purchase'
                WHEN scheme = 'intent' AND carted THEN 'add_to_cart'
                WHEN scheme = 'intent' AND marked THEN 'add_to_favorite'
                WHEN carted OR marked THEN 'add_to_consider' END AS intent
    FROM buyer_days, (VALUES ('basic'), ('intent'), ('breadth')) schemes(scheme)
)
SELECT scheme,
       CASE WHEN viewed THEN concat_ws('_to_', browsing, intent) ELSE coalesce('directly_' || intent, 'no_browse') END AS state,
       count(*) AS days, count(*) / (SELECT count(*) FROM buyer_days) AS share
FROM parts GROUP BY 1, 2
