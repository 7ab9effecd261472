-- uses: issue_documents
SELECT issue_id, listed ->> '$.type.DepartmentTypeId' AS department_type_id, listed ->> '$.type.Name' AS department_name
FROM (SELECT issue_id, unnest(json_extract(doc, '$.departments[*]')) AS listed FROM issue_documents)
