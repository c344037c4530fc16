WITH days AS (SELECT DISTINCT deduction_date AS day FROM $staged_claims)
SELECT coalesce(max(day) FILTER (neighbours >= 2), max(day)) AS as_of
FROM (
    SELECT day, (SELECT count(*) FROM days WHERE later.day - day BETWEEN 1 AND 14) AS neighbours
    FROM days AS later
)
