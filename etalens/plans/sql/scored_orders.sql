-- The candidate ETA rule scored on every cleaned order, used as the CTE `scored`.
WITH z AS (
    SELECT *, rn <= floor(0.6 * n) AS before, md5('42:' || CAST(id AS VARCHAR)) AS h FROM cleaned_ids
), s AS (
    SELECT *, (CAST(('0x' || substr(h, 1, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS u1,
              (CAST(('0x' || substr(h, 9, 8)) AS UBIGINT) + 0.5) / 4294967296.0 AS u2
    FROM z
), m AS (
    SELECT *, CASE WHEN before THEN 'Before Optimization' ELSE 'After Optimization' END AS phase,
           CASE WHEN estimated_total_mins IS NOT NULL THEN
               greatest(5, least(120, estimated_total_mins * 2.8 + CASE WHEN before THEN 3 ELSE 1 END
                        + CASE WHEN before THEN 10 ELSE 7.2 END * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2)))
           END AS eta_model
    FROM s
)
SELECT *, actual_duration_mins - eta_model AS model_error FROM m
