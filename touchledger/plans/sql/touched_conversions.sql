SELECT DISTINCT conv_id FROM answered_weight
