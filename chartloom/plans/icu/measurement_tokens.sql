SELECT source, row_id, subject_id, hour, token, token_idx, mortality_tf FROM $horizon_tokens WHERE time_h = 48
