SELECT record_id, coalesce(visibility = 'daylight', false) AS is_day FROM positions
