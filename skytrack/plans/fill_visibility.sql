SELECT record_id,
  CASE WHEN visibility IS NOT NULL THEN visibility ELSE CASE WHEN longitude IS NULL OR isnan(longitude) THEN NULL
       WHEN (CASE WHEN abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360) > 180
                  THEN 360 - abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360)
                  ELSE abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360) END) > 100
       THEN 'eclipsed' ELSE 'daylight' END END AS visibility_filled,
  CASE WHEN visibility IS NOT NULL THEN 'reported' WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) THEN 'derived' END AS source
FROM positions
