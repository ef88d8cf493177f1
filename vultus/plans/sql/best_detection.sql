-- Highest-scoring detection of each scene at or above the 0.3 face threshold.
SELECT scene_id, arg_min(det_id, (-score, det_id)) AS det_id, arg_min(detector, (-score, det_id)) AS detector,
       max(score) AS score
FROM detections WHERE score >= 0.3 AND isfinite(score)
GROUP BY scene_id
