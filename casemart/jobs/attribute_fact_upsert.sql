-- uses: document_attributes
WITH newest AS (
    SELECT issue_id, delivery_id, position FROM issue_documents
    WHERE issue_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY landed_at DESC, delivery_id DESC, position DESC) = 1
)
SELECT issue_id, attribute_key, attribute_value, delivery_id
FROM document_attributes SEMI JOIN newest USING (delivery_id, position)
WHERE attribute_value IS NOT NULL
UNION
SELECT *, NULL FROM src_custom_attributes ANTI JOIN newest USING (issue_id)
