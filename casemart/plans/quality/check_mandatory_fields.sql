-- uses: issue_cells
SELECT column_name, count(column_no) AS row_count, count(column_no) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')) AS blank_count,
    column_name IN ('created_at', 'title') AS is_mandatory, NOT is_mandatory OR null_count = 0 AS passed
FROM (SELECT column_name FROM (DESCRIBE src_issues)) LEFT JOIN issue_cells USING (column_name)
GROUP BY column_name
