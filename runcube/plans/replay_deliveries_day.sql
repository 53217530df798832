-- Routed deliveries of the day 2024-03-15, all hours.
SELECT * FROM ({{route_deliveries}}) r WHERE day = '2024-03-15'
