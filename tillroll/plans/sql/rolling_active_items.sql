WITH sightings AS (SELECT DISTINCT location_id, day, item_id FROM sold)
SELECT d.location_id, d.day::VARCHAR AS date_id, count(*) FILTER (s.day = d.day) AS items_today,
       count(DISTINCT s.item_id) AS items_28d
FROM (SELECT DISTINCT location_id, day FROM sightings) d
JOIN sightings s ON s.location_id = d.location_id AND s.day BETWEEN d.day - 27 AND d.day
GROUP BY d.location_id, d.day
