-- Photo ids delivered more than once.
SELECT photo_id, count(*)::BIGINT AS copies,
       count(DISTINCT (photo_id, owner_id, tags, date_taken, place_id, uploaded_at)) = 1 AS identical
FROM photos GROUP BY photo_id HAVING count(*) > 1
