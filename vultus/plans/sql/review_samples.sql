-- First 40 predictions per run and model overall, among correct and among incorrect ones.
WITH pp AS (SELECT DISTINCT run_id, model, probe_id, label, pred_label FROM probe_predictions),
tagged AS (
    SELECT *, pred_label = label AS correct FROM pp
),
bucketed AS (
    SELECT *, 'all' AS bucket FROM tagged
    UNION ALL SELECT *, CASE WHEN correct THEN 'correct' ELSE 'incorrect' END FROM tagged
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, model, bucket ORDER BY probe_id) AS slot FROM bucketed
)
SELECT run_id, model, bucket, slot::INTEGER AS slot, probe_id, 's' || (label + 1) AS true_name,
       CASE WHEN pred_label = -1 THEN 'unk' ELSE 's' || (pred_label + 1) END AS pred_name, correct
FROM numbered WHERE slot <= 40
