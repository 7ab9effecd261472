SELECT * FROM src_custom_attributes
