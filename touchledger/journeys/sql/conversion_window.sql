SELECT window_name, conv_id, user_id, conv_date, conv_time, revenue
FROM all_conversions
JOIN (
    VALUES
        ('dates', TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01'),
        ('from', TIMESTAMP '2025-02-15 12:00:00', NULL),
        ('until', NULL, TIMESTAMP '2025-02-01'),
        ('all', NULL, NULL)
) AS windows (window_name, starts, ends)
    ON (starts IS NULL OR moment >= epoch(starts)) AND (ends IS NULL OR moment < epoch(ends))
