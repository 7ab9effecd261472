-- Every cell of the issue table as text, with the name and number of its column.
SELECT issue_id, generate_subscripts(map_keys(cells), 1) AS column_no, unnest(map_keys(cells)) AS column_name,
    unnest(map_values(cells)) AS cell
FROM (SELECT issue_id, json_transform(to_json(src_issues), '"MAP(VARCHAR, VARCHAR)"') AS cells FROM src_issues)
