-- Deliveries and distinct repositories per day, hour and routed action or
-- reject reason.
SELECT day, hour, coalesce(action, 'reject:' || reason) AS outcome, count(*) AS deliveries,
       count(DISTINCT repository) AS repositories
FROM ({{route_deliveries}}) r GROUP BY ALL
