SELECT DISTINCT * FROM src_departments
