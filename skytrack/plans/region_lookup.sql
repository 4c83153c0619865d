SELECT p.record_id, coalesce(
  (SELECT b.region_name FROM region_boxes b
    WHERE p.latitude >= b.lat_lo AND p.latitude < b.lat_hi
      AND ((b.lon_lo IS NULL AND b.lon_hi IS NULL)
           OR (p.longitude IS NOT NULL AND NOT isnan(p.longitude) AND p.longitude >= b.lon_lo AND p.longitude < b.lon_hi))
    ORDER BY b.region_id LIMIT 1),
  CASE WHEN p.latitude IS NOT NULL AND NOT isnan(p.latitude)
        AND EXISTS (SELECT 1 FROM region_boxes b WHERE p.latitude >= b.lat_lo AND p.latitude < b.lat_hi)
       THEN 'Ocean' ELSE 'Unknown' END) AS region FROM positions p
