-- Final scenes table of the ingest stream: one row per scene with its copy count.
SELECT scene_id, any_value(camera_id) AS camera_id, any_value(captured_at) AS captured_at,
       min(ingested_at) AS ingested_at, count(*) AS n_copies,
       CASE WHEN any_value(captured_at) IS NULL THEN NULL
            ELSE trunc(epoch(min(ingested_at)) - epoch(any_value(captured_at)))::BIGINT END AS lag_seconds
FROM scene_frames GROUP BY scene_id
