-- True-by-predicted counts per stored run and model, rejects left out.
WITH pp AS (SELECT DISTINCT run_id, model, probe_id, label, pred_label FROM probe_predictions)
SELECT run_id, model, label::INTEGER AS label, pred_label::INTEGER AS pred_label, count(*) AS count
FROM pp WHERE pred_label <> -1 GROUP BY run_id, model, label, pred_label
