-- Place ids used by photos but missing from the gazetteer.
SELECT place_id, count(*)::BIGINT AS n, min(uploaded_at) AS first_upload, max(uploaded_at) AS last_upload
FROM photos
WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT place_id FROM places WHERE place_id IS NOT NULL)
GROUP BY place_id
