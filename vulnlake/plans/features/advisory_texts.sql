-- The text of each advisory.
SELECT doc_id, coalesce(description, '') || if(source = 'GitHub', ' ' || coalesce(summary, ''), '') AS text
FROM advisory_store
