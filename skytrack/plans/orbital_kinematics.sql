SELECT record_id, 6371 + altitude_km AS radius_km, velocity_kmh / 3.6 AS speed_ms FROM positions
