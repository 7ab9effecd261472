-- uses: log_summaries
SELECT * FROM log_summaries
