SELECT *
FROM deduction_revisions
WHERE deduction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY deduction_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC
) = 1
