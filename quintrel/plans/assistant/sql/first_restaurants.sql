SELECT DISTINCT ON (lower(name)) lower(name) AS name_key, * FROM restaurants ORDER BY oid
