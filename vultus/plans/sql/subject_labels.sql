-- Class label to folder-name mapping of every predicted label, rejects shown as unknown.
WITH labels AS (SELECT DISTINCT pred_label FROM probe_predictions)
SELECT l.pred_label::INTEGER AS pred_label,
       CASE WHEN l.pred_label = -1 THEN 'Unknown' ELSE 's' || (l.pred_label + 1) END AS name,
       CASE WHEN l.pred_label = -1 THEN 'unk' ELSE 's' || (l.pred_label + 1) END AS report_name,
       s.subject_no::INTEGER AS subject_no,
       trim(s.display_name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS display_name
FROM labels l LEFT JOIN subjects s ON s.subject_no = l.pred_label + 1
