SELECT id, rn, CASE WHEN rn <= n // 2 THEN 'Pre-Optimization' ELSE 'Post-Optimization' END AS phase
FROM cleaned_ids
