SELECT DISTINCT ON (version_id) * FROM issue_feed
