SELECT id, count(*) AS fixes, count(*) FILTER (WHERE visibility = 'daylight') AS day_fixes,
  count(*) - count(*) FILTER (WHERE visibility = 'daylight') AS night_fixes,
  count(*) FILTER (WHERE visibility = 'daylight') / count(*) AS day_share
FROM positions GROUP BY id
