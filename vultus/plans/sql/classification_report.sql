-- Per-class precision, recall, F1 and support with accuracy, macro and weighted rows.
WITH pp AS (SELECT DISTINCT run_id, model, probe_id, label, pred_label FROM probe_predictions),
classes AS (
    SELECT DISTINCT run_id, model, label AS c FROM pp
    UNION SELECT DISTINCT run_id, model, pred_label AS c FROM pp WHERE pred_label <> -1
),
per AS (
    SELECT cl.run_id, cl.model, cl.c,
           count(*) FILTER (WHERE pp.label = cl.c AND pp.pred_label = cl.c) AS tp,
           count(*) FILTER (WHERE pp.pred_label = cl.c) AS n_pred,
           count(*) FILTER (WHERE pp.label = cl.c) AS support
    FROM classes cl JOIN pp ON pp.run_id = cl.run_id AND pp.model = cl.model
    GROUP BY cl.run_id, cl.model, cl.c
),
pr AS (
    SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r
    FROM per
),
prf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM pr),
tot AS (
    SELECT run_id, model, count(*) AS n, avg(CASE WHEN label = pred_label THEN 1.0 ELSE 0.0 END) AS acc
    FROM pp GROUP BY run_id, model
)
SELECT run_id, model, c::VARCHAR AS class, p AS precision, r AS recall, f AS f1_score, support FROM prf
UNION ALL
SELECT run_id, model, 'accuracy', NULL, NULL, acc, n FROM tot
UNION ALL
SELECT prf.run_id, prf.model, 'macro avg', avg(p), avg(r), avg(f), any_value(tot.n)
FROM prf JOIN tot USING (run_id, model) GROUP BY prf.run_id, prf.model
UNION ALL
SELECT prf.run_id, prf.model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), any_value(tot.n)
FROM prf JOIN tot USING (run_id, model) GROUP BY prf.run_id, prf.model
