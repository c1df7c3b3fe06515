SELECT id, created_at, rn, n AS total FROM cleaned_ids
