-- First 500 published (trs id, version) pairs in binary string order.
SELECT DISTINCT trs_id, version FROM workflow_catalog WHERE published
ORDER BY trs_id COLLATE "C", version COLLATE "C" LIMIT 500
