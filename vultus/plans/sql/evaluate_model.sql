-- Accuracy, coverage and macro metrics of every stored prediction run and model.
WITH pp AS (SELECT DISTINCT run_id, model, probe_id, label, pred_label FROM probe_predictions),
acc AS (
    SELECT run_id, model, count(*) AS n,
           avg(CASE WHEN pred_label = label THEN 1.0 ELSE 0.0 END) AS accuracy,
           avg(CASE WHEN pred_label <> -1 THEN 1.0 ELSE 0.0 END) AS coverage
    FROM pp GROUP BY run_id, model
),
ok AS (SELECT * FROM pp WHERE pred_label <> -1),
classes AS (SELECT DISTINCT run_id, model, label AS c FROM ok UNION SELECT DISTINCT run_id, model, pred_label AS c FROM ok),
per AS (
    SELECT cl.run_id, cl.model, cl.c,
           count(*) FILTER (WHERE ok.label = cl.c AND ok.pred_label = cl.c) AS tp,
           count(*) FILTER (WHERE ok.pred_label = cl.c) AS n_pred,
           count(*) FILTER (WHERE ok.label = cl.c) AS n_true
    FROM classes cl JOIN ok ON ok.run_id = cl.run_id AND ok.model = cl.model GROUP BY cl.run_id, cl.model, cl.c
),
pr AS (
    SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p,
              CASE WHEN n_true > 0 THEN tp / n_true ELSE 0.0 END AS r
    FROM per
),
macro AS (
    SELECT run_id, model, avg(p) AS precision_macro, avg(r) AS recall_macro,
           avg(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END) AS f1_macro
    FROM pr GROUP BY run_id, model
),
evaluated AS (
    SELECT acc.*, coalesce(macro.precision_macro, 0.0) AS precision_macro,
           coalesce(macro.recall_macro, 0.0) AS recall_macro, coalesce(macro.f1_macro, 0.0) AS f1_macro
    FROM acc LEFT JOIN macro USING (run_id, model)
)
SELECT run_id, model, n, accuracy, coverage, precision_macro, recall_macro, f1_macro FROM evaluated
