-- Delivery contents archived two or more times under different keys.
SELECT arg_min(object_key, (last_modified, object_key)) AS first_key, count(*) AS copies,
       list_sort(list(object_key)) AS keys
FROM deliveries GROUP BY content HAVING count(*) >= 2
