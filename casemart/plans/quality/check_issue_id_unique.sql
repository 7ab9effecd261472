-- uses: issue_cells
WITH differing AS (
    SELECT issue_id, column_no, column_name FROM issue_cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT issue_id, count(*) AS row_count, count(DISTINCT issue) AS distinct_rows,
    (
        SELECT coalesce(string_agg(column_name, ',' ORDER BY column_no), '') FROM differing
        WHERE differing.issue_id = issue.issue_id
    ) AS differing_columns
FROM src_issues AS issue
GROUP BY issue_id
HAVING count(*) > 1
