-- uses: orphaned_lines
SELECT 'Orphaned Items' AS test, count(*) AS count FROM orphaned_lines
