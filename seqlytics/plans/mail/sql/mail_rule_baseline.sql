WITH counts(actual, c10, c30, c60) AS (
    SELECT open_flag, COLUMNS('^open_count')::BIGINT FROM mail_sends WHERE open_flag IN (0, 1)
), judged AS (
    SELECT *, (3 * c10 > c30 OR 2 * c30 > c60)::INT AS guess FROM counts
), classes AS (
    SELECT class_label::INT AS class_label, count(*) FILTER (actual = class_label) AS support,
           count(*) FILTER (guess = class_label) AS predicted_rows,
           count(*) FILTER (actual = class_label AND guess = class_label) AS correct,
           correct / greatest(predicted_rows, 1) AS class_precision, correct / greatest(support, 1) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM range(2) labels(class_label) LEFT JOIN judged ON true GROUP BY labels.class_label
), scores AS (
    SELECT actual, c10, count(*) AS n FROM judged GROUP BY 1, 2
)
SELECT *, sum(correct) OVER () / greatest(sum(support) OVER (), 1) AS accuracy, avg(class_f1) OVER () AS macro_f1,
       (SELECT CASE WHEN isfinite(corr(actual, guess)) THEN corr(actual, guess) ELSE 0 END FROM judged) AS mcc,
       avg(class_recall) OVER () AS rule_auc,
       (SELECT coalesce(sum(p.n * q.n * (sign(p.c10 - q.c10) + 1) / 2) / sum(p.n * q.n), 0)
        FROM scores p JOIN scores q ON p.actual > q.actual) AS score_auc
FROM classes
