SELECT record_id,
  CASE WHEN (latitude IS NOT NULL AND NOT isnan(latitude)) THEN CASE WHEN latitude >= 0 THEN 'North' ELSE 'South' END END AS ns,
  CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) THEN CASE WHEN longitude >= 0 THEN 'East' ELSE 'West' END END AS ew,
  CASE WHEN (latitude IS NOT NULL AND NOT isnan(latitude)) THEN abs(latitude) END AS lat_abs,
  CASE WHEN (latitude IS NOT NULL AND NOT isnan(latitude)) THEN CASE WHEN latitude >= 0 THEN 'N' ELSE 'S' END END AS ns_letter,
  CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) THEN abs(longitude) END AS lon_abs,
  CASE WHEN (longitude IS NOT NULL AND NOT isnan(longitude)) THEN CASE WHEN longitude >= 0 THEN 'E' ELSE 'W' END END AS ew_letter
FROM positions
