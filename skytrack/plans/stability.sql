SELECT id, stddev_pop(altitude_km) AS stddev_alt, stddev_pop(velocity_kmh) AS stddev_vel,
  CASE WHEN stddev_pop(altitude_km) < 1 THEN 'Stable' ELSE 'Variable' END AS altitude_stability,
  CASE WHEN stddev_pop(velocity_kmh) < 50 THEN 'Stable' ELSE 'Variable' END AS velocity_stability
FROM positions GROUP BY id
