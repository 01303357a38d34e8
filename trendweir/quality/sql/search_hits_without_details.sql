SELECT run_id, video_id, search_term, first_slot,
    CASE WHEN run_id IN (SELECT run_id FROM video_responses) THEN 'not_returned'
        ELSE 'no_response' END AS reason
FROM hit_ids
ANTI JOIN detail_items USING (run_id, video_id)
