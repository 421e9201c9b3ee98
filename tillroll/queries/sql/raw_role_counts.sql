-- uses: raw_documents
SELECT doc ->> '/role' AS role, count(*) AS count
FROM raw_documents
WHERE source = 'user_export' AND role IS NOT NULL
GROUP BY ALL
