SELECT * FROM issue_feed
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY updated_at DESC, version_id DESC) = 1
