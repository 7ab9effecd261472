-- uses: judged_files
SELECT delivery_id, file_path, landed_at, body, reason,
    (
        SELECT first(sound.delivery_id ORDER BY sound.landed_at, sound.delivery_id) FROM judged_files AS sound
        WHERE sound.reason IS NULL AND sound.file_path = bad.file_path
            AND (sound.landed_at, sound.delivery_id) > (bad.landed_at, bad.delivery_id)
    ) AS resolved_by
FROM judged_files AS bad
WHERE reason IS NOT NULL
