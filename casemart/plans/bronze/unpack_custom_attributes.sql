-- uses: document_attributes
SELECT issue_id, attribute_key, attribute_value FROM document_attributes WHERE attribute_value IS NOT NULL
