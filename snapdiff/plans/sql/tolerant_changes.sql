-- The employee audit on normalised text. The rating, position 12 of v, is compared as a number.
WITH folded AS (
    SELECT *, [
        nullif(trim(regexp_replace(lower(nfc_normalize(text)), '[ \t-\r]+', ' ', 'g'), ' '), '')
        FOR text IN v[:11] || v[13:]] AS texts
    FROM (SELECT *, true AS is_prev FROM prev UNION ALL SELECT *, false FROM curr)
)
SELECT c.* EXCLUDE (v, is_prev, texts),
    CASE
        WHEN p.v IS NULL THEN 'I'
        WHEN p.texts IS NOT DISTINCT FROM c.texts
            AND (p.rating IS NOT DISTINCT FROM c.rating OR abs(p.rating - c.rating) <= 0.001) THEN 'NC'
        ELSE 'U'
    END AS cdc_flag,
    cdc_flag = 'NC' AND p.v IS DISTINCT FROM c.v AS cosmetic
FROM folded c LEFT JOIN folded p ON p.is_prev AND p.emp_id = c.emp_id
WHERE NOT c.is_prev
