WITH RECURSIVE
-- Subqueries that the statements in this folder build on.
-- The column v holds a row's non-key values in a form that IS NOT DISTINCT FROM compares exactly.

-- Employees ---------------------------------------------------------------------------------------------------------

prev AS (
    SELECT *, [
        first_name, last_name, dept, role, location, salary::TEXT, bonus::TEXT, age::TEXT, years_exp::TEXT,
        manager_id::TEXT, team_size::TEXT, replace(rating::TEXT, '-nan', 'nan'), status, email] AS v
    FROM employees_prev
),
curr AS (
    SELECT *, [
        first_name, last_name, dept, role, location, salary::TEXT, bonus::TEXT, age::TEXT, years_exp::TEXT,
        manager_id::TEXT, team_size::TEXT, replace(rating::TEXT, '-nan', 'nan'), status, email] AS v
    FROM employees_curr
),
-- The name of each position in v.
value_columns AS (
    SELECT unnest(range(1, 15)) AS position, unnest([
        'first_name', 'last_name', 'dept', 'role', 'location', 'salary', 'bonus', 'age', 'years_exp',
        'manager_id', 'team_size', 'rating', 'status', 'email']) AS column_name
),
-- Each rating as v has it, and as Java prints it: with an exponent below 0.001 and from ten million up.
rating_texts AS (
    SELECT DISTINCT v[12] AS plain, CASE
        WHEN isnan(rating) THEN 'NaN'
        WHEN isinf(rating) THEN replace(plain, 'inf', 'Infinity')
        WHEN rating = 0 OR abs(rating) >= 0.001 AND abs(rating) < 1e7 THEN plain
        ELSE if(rating < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
            || 'E' || split_part(printf('%.*e', length(digits)::INT - 1, rating), 'e', 2)::INT
    END AS printed
    FROM (
        SELECT *, trim(regexp_replace(v[12], 'e.*|[-.]', '', 'g'), '0') AS digits
        FROM (FROM prev UNION ALL FROM curr))
),
-- Every matching pair and every unmatched row.
full_audit AS (
    SELECT emp_id, c.* EXCLUDE (emp_id, v),
        CASE WHEN p.v IS NULL THEN 'I' WHEN c.v IS NULL THEN 'D' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END
            AS cdc_flag
    FROM curr c FULL JOIN prev p USING (emp_id)
),
-- Each distinct row, with how often either snapshot has it.
variants AS (
    SELECT emp_id, v, first(COLUMNS(* EXCLUDE (emp_id, v, is_prev))),
        count(*) FILTER (is_prev) AS prev_count, count(*) FILTER (NOT is_prev) AS curr_count
    FROM (SELECT *, true AS is_prev FROM prev UNION ALL SELECT *, false FROM curr)
    GROUP BY emp_id, v
),
-- The snapshots without repeats, null ids, and ids that have differing rows in either.
clear_ids AS (
    SELECT emp_id FROM variants WHERE emp_id IS NOT NULL
    GROUP BY emp_id HAVING count(*) FILTER (prev_count > 0) <= 1 AND count(*) FILTER (curr_count > 0) <= 1
),
clear_prev AS (SELECT DISTINCT ON (emp_id) * FROM prev SEMI JOIN clear_ids USING (emp_id)),
clear_curr AS (SELECT DISTINCT ON (emp_id) * FROM curr SEMI JOIN clear_ids USING (emp_id)),
clear_flags AS (
    SELECT emp_id,
        CASE WHEN p.v IS NULL THEN 'I' WHEN c.v IS NULL THEN 'D' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END
            AS cdc_flag
    FROM clear_prev p FULL JOIN clear_curr c USING (emp_id)
),
changed_cells AS (
    SELECT emp_id, column_name, p.v[position] AS old_text, c.v[position] AS new_text
    FROM clear_prev p JOIN clear_curr c USING (emp_id)
    JOIN value_columns ON p.v[position] IS DISTINCT FROM c.v[position]
),

-- Reporting lines and email addresses -------------------------------------------------------------------------------

manager_links AS (
    SELECT side, emp_id, min(manager_id) AS manager
    FROM (SELECT 'prev' AS side, * FROM employees_prev UNION ALL SELECT 'curr', * FROM employees_curr)
    WHERE emp_id IS NOT NULL GROUP BY side, emp_id
),
walks AS (
    SELECT side, emp_id, manager, []::BIGINT[] AS chain FROM manager_links
    UNION ALL
    SELECT w.side, w.emp_id, l.manager, list_append(w.chain, l.emp_id)
    FROM walks w JOIN manager_links l ON l.side = w.side AND l.emp_id = w.manager
    WHERE l.emp_id <> w.emp_id AND NOT list_contains(w.chain, l.emp_id)
),
chains AS (SELECT side, emp_id, arg_max(chain, len(chain)) AS chain FROM walks GROUP BY side, emp_id),

-- Assignments, grants and profiles ----------------------------------------------------------------------------------

prev_assignments AS (
    SELECT dept_id, emp_id, start_date, [name, weekly_hours::TEXT, pay_band::TEXT, start_date::TEXT] AS v
    FROM assignments_prev
),
curr_assignments AS (
    SELECT dept_id, emp_id, name, weekly_hours, pay_band, start_date,
        [name, weekly_hours::TEXT, pay_band, start_date::TEXT] AS v
    FROM assignments_curr
),
assignment_audit AS (
    SELECT c.* EXCLUDE (v),
        CASE WHEN p.v IS NULL THEN 'I' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END AS cdc_flag
    FROM curr_assignments c LEFT JOIN prev_assignments p USING (dept_id, emp_id)
),
prev_grants AS (SELECT emp_id, entitlement FROM access_grants WHERE side = 'prev'),
curr_grants AS (SELECT emp_id, entitlement FROM access_grants WHERE side = 'curr'),
grant_audit AS (
    SELECT c.*, if(p.emp_id IS NULL, 'I', 'NC') AS cdc_flag
    FROM curr_grants c LEFT JOIN prev_grants p ON p.emp_id = c.emp_id AND p.entitlement = c.entitlement
),
profile_pairs AS (
    SELECT c.emp_id, c.desk_code, p.emp_id IS NOT NULL AS matched, concat_ws(',',
        if(p.hired_on IS DISTINCT FROM c.hired_on, 'hired_on', NULL),
        if(p.last_login IS DISTINCT FROM c.last_login, 'last_login', NULL),
        if(p.is_remote IS DISTINCT FROM c.is_remote, 'is_remote', NULL),
        if(p.hourly_rate IS DISTINCT FROM c.hourly_rate, 'hourly_rate', NULL),
        if(replace(p.leave_days::TEXT, '-nan', 'nan') IS DISTINCT FROM replace(c.leave_days::TEXT, '-nan', 'nan'),
            'leave_days', NULL),
        if(p.skills IS DISTINCT FROM c.skills, 'skills', NULL),
        if(p.address IS DISTINCT FROM c.address, 'address', NULL),
        if(list_sort(map_entries(p.prefs)) IS DISTINCT FROM list_sort(map_entries(c.prefs)), 'prefs', NULL),
        if(p.badge IS DISTINCT FROM c.badge, 'badge', NULL),
        if(p.notes IS DISTINCT FROM c.notes, 'notes', NULL)) AS changed
    FROM profiles_curr c LEFT JOIN profiles_prev p ON p.emp_id = c.emp_id
),

-- The feed ----------------------------------------------------------------------------------------------------------

feed AS (
    SELECT *, [
        first_name, last_name, dept, role, location, salary::TEXT, bonus::TEXT, age::TEXT, years_exp::TEXT,
        manager_id::TEXT, team_size::TEXT, replace(rating::TEXT, '-nan', 'nan'), status, email] AS v
    FROM employee_feed
),
-- Without redeliveries and null ids, numbered by n in the order of saving.
records AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, record_id) AS n
    FROM (SELECT DISTINCT ON (record_id) * FROM feed WHERE emp_id IS NOT NULL)
),
last_records AS (SELECT * FROM records QUALIFY n = max(n) OVER (PARTITION BY emp_id)),
-- Each id's sorted list of distinct rows once the whole feed is applied.
replayed AS (
    SELECT emp_id, list(v ORDER BY v) AS rows
    FROM (
        SELECT emp_id, v FROM last_records WHERE NOT is_deleted
        UNION SELECT emp_id, v FROM prev ANTI JOIN last_records USING (emp_id))
    WHERE emp_id IS NOT NULL GROUP BY emp_id
),
save_audit AS (
    SELECT c.* EXCLUDE (record_id, changed_at, is_deleted, v),
        CASE WHEN p.v IS NULL THEN 'I' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END AS cdc_flag
    FROM feed c LEFT JOIN prev p USING (emp_id) WHERE NOT is_deleted
),

-- The roster --------------------------------------------------------------------------------------------------------

dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM roster_snapshots GROUP BY 1),
roster AS (
    SELECT DISTINCT emp_id, snapshot_date, n, struct_pack(dept_id, pay_band, salary, terms, status) AS v
    FROM roster_snapshots JOIN dates USING (snapshot_date)
),
roster_audit AS (
    SELECT d.snapshot_date, coalesce(c.emp_id, p.emp_id) AS emp_id, unnest(c.v),
        CASE WHEN p.n IS NULL THEN 'I' WHEN c.n IS NULL THEN 'D' WHEN p.v IS DISTINCT FROM c.v THEN 'U' ELSE 'NC' END
            AS cdc_flag
    FROM roster c FULL JOIN roster p ON p.emp_id = c.emp_id AND p.n + 1 = c.n
    JOIN dates d ON d.n = coalesce(c.n, p.n + 1)
),
roster_versions AS (
    SELECT emp_id, v, valid_from, snapshot_date AS valid_to
    FROM (
        SELECT emp_id, v, min(snapshot_date) AS valid_from, max(n) AS last_n
        FROM (SELECT *, n - row_number() OVER (PARTITION BY emp_id, v ORDER BY n) AS run FROM roster)
        GROUP BY emp_id, v, run)
    LEFT JOIN dates ON n = last_n + 1
),

-- CSV exports -------------------------------------------------------------------------------------------------------

csv_columns AS (
    SELECT 1 AS position, 'emp_id' AS column_name UNION ALL SELECT position + 1, column_name FROM value_columns
),
-- The data lines, each cut into the list f of its fields.
csv_lines AS (
    SELECT *, [
        nullif(if(field LIKE '"%', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
    FROM csv_exports WHERE line_no > 1 AND trim(line, ' ') <> ''
),
-- Each non-null field with its kind: 2 for an integer, 3 for a decimal, 4 for text.
csv_fields AS (
    SELECT file_id, line_no, side, position, column_name, field, CASE
        WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 2
        WHEN regexp_full_match(field, '[+-]?[0-9]+[.][0-9]+') THEN 3
        ELSE 4
    END AS kind
    FROM (SELECT file_id, line_no, side, unnest(f) AS field, generate_subscripts(f, 1) AS position FROM csv_lines)
    JOIN csv_columns USING (position)
    WHERE field IS NOT NULL
),
csv_bad_numbers AS (
    SELECT file_id, line_no, arg_min(column_name, position) AS bad_column
    FROM csv_fields
    WHERE column_name IN ('emp_id', 'salary', 'bonus', 'age', 'years_exp', 'manager_id', 'team_size', 'rating')
        AND (kind > if(column_name IN ('bonus', 'rating'), 3, 2)
            OR try_cast(split_part(field, '.', 1) AS BIGINT) IS NULL)
    GROUP BY file_id, line_no
),
csv_valid AS (
    SELECT * EXCLUDE (file_id, line_no)
    FROM (
        SELECT file_id, line_no, side, try_cast(f[1] AS BIGINT) AS emp_id, f[2] AS first_name, f[3] AS last_name,
            f[4] AS dept, f[5] AS role, f[6] AS location, try_cast(f[7] AS BIGINT) AS salary,
            try_cast(f[8] AS DOUBLE) + 0 AS bonus, try_cast(f[9] AS BIGINT) AS age,
            try_cast(f[10] AS BIGINT) AS years_exp, try_cast(f[11] AS BIGINT) AS manager_id,
            try_cast(f[12] AS BIGINT) AS team_size, try_cast(f[13] AS DOUBLE) + 0 AS rating, f[14] AS status,
            f[15] AS email
        FROM csv_lines WHERE len(f) = 15)
    ANTI JOIN csv_bad_numbers USING (file_id, line_no)
)
