SELECT conv_id, session_id, 1 / n AS ihc FROM journey
