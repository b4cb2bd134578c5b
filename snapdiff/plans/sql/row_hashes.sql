-- The SHA-256 of each current row's delimited text.
SELECT emp_id,
    sha256(array_to_string([coalesce(field, '__NULL__') FOR field IN v[:11] || [printed] || v[13:]], '|')) AS row_hash
FROM curr LEFT JOIN rating_texts ON plain = v[12]
