SELECT
    deduction_id, reason_code, reason_description,
    upper(regexp_replace(reason_code, '\A\p{Zs}+|\p{Zs}+\z', '', 'g')) AS staged_reason_code,
    regexp_replace(reason_description, '\A\p{Zs}+|\p{Zs}+\z', '', 'g') AS staged_reason_description
FROM fact_deductions
