SELECT id, rn, CASE WHEN rn <= floor(0.6 * n) THEN 'Before Optimization' ELSE 'After Optimization' END AS phase
FROM cleaned_ids
