-- Every advisory under its source and once more under 'ALL'.
SELECT * FROM advisory_store
UNION ALL
SELECT * REPLACE ('ALL' AS source) FROM advisory_store
