SELECT record_id, CAST(i AS INTEGER) AS point_idx,
  latitude + (500.0 / 111.0) * sin(radians(i * 10)) AS ring_lat,
  longitude + (500.0 / 111.0) * cos(radians(i * 10)) / cos(radians(latitude)) AS ring_lon
FROM positions, range(0, 37) t(i)
WHERE (latitude IS NOT NULL AND NOT isnan(latitude)) AND (longitude IS NOT NULL AND NOT isnan(longitude)) AND abs(latitude) < 90
