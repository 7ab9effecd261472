"""Plans over the API feed, where each row is a full snapshot of one issue version."""
