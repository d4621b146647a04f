-- uses: journey_attributes
WITH cards AS (
    SELECT *, epoch_ms((action_time + 8 * 3600) * 1000)::DATE AS paid_on, isodow(paid_on)::INT AS day_of_week,
           floor((paid_on - DATE '2019-09-30') / 7) AS week_no, coalesce(twd_amt, 0)::DECIMAL(28, 6) AS amount
    FROM journey_attributes WHERE event_name = 'card_purchase' AND town IS NOT NULL
), used AS (
    SELECT * FROM cards
    WHERE week_no BETWEEN 0 AND 8 AND merchant_flag = 'Y'
      AND actor_id IN (SELECT actor_id FROM cards WHERE week_no BETWEEN 1 AND 8 GROUP BY actor_id HAVING count(*) >= 10)
), places AS (
    SELECT actor_id, day_of_week, category, town FROM used GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY actor_id, day_of_week ORDER BY count(*) DESC, sum(amount) DESC, category, town) = 1
), merchants AS (
    SELECT actor_id, category, town, merchant_name FROM used GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY actor_id, category, town ORDER BY count(*) DESC, sum(amount) DESC, merchant_name) = 1
)
SELECT * FROM places LEFT JOIN merchants USING (actor_id, category, town)
