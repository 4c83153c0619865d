SELECT record_id, CASE WHEN NOT (latitude IS NOT NULL AND NOT isnan(latitude)) THEN 'Unknown'
  WHEN latitude >= -90 AND latitude < -60 THEN 'Antarctica'
  WHEN latitude >= -60 AND latitude < -30 THEN 'Southern Ocean'
  WHEN latitude >= -30 AND latitude < 0 THEN CASE
    WHEN longitude >= -180 AND longitude < -90 THEN 'South America'
    WHEN longitude >= -90 AND longitude < 20 THEN 'South America / Atlantic'
    WHEN longitude >= 20 AND longitude < 60 THEN 'Africa / Indian Ocean'
    WHEN longitude >= 60 AND longitude < 180 THEN 'Australia / Pacific'
    ELSE 'Ocean' END
  WHEN latitude >= 0 AND latitude < 30 THEN CASE
    WHEN longitude >= -180 AND longitude < -90 THEN 'Pacific Ocean'
    WHEN longitude >= -90 AND longitude < -20 THEN 'Central America / Caribbean'
    WHEN longitude >= -20 AND longitude < 20 THEN 'Atlantic Ocean'
    WHEN longitude >= 20 AND longitude < 60 THEN 'Africa / Middle East'
    WHEN longitude >= 60 AND longitude < 100 THEN 'Indian Ocean'
    WHEN longitude >= 100 AND longitude < 180 THEN 'Southeast Asia / Pacific'
    ELSE 'Ocean' END
  WHEN latitude >= 30 AND latitude < 60 THEN CASE
    WHEN longitude >= -180 AND longitude < -120 THEN 'North Pacific'
    WHEN longitude >= -120 AND longitude < -60 THEN 'North America'
    WHEN longitude >= -60 AND longitude < 0 THEN 'North Atlantic'
    WHEN longitude >= 0 AND longitude < 40 THEN 'Europe'
    WHEN longitude >= 40 AND longitude < 80 THEN 'Central Asia'
    WHEN longitude >= 80 AND longitude < 140 THEN 'East Asia'
    WHEN longitude >= 140 AND longitude < 180 THEN 'North Pacific'
    ELSE 'Ocean' END
  WHEN latitude >= 60 AND latitude < 90 THEN 'Arctic Ocean / Northern regions'
  ELSE 'Unknown' END AS region FROM positions
