SELECT record_id, CASE WHEN longitude IS NULL OR isnan(longitude) THEN NULL
       WHEN (CASE WHEN abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360) > 180
                  THEN 360 - abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360)
                  ELSE abs(longitude - ((ts_unix % 86400 + 86400) % 86400) / 86400 * 360) END) > 100
       THEN 'eclipsed' ELSE 'daylight' END AS state FROM positions
