SELECT * EXCLUDE (rn, n) FROM cleaned_ids
