"""Journey scoring with an external model: batching, JSON requests, retries and reply parsing."""
