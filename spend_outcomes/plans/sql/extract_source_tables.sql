-- Rows and missing values per source column.
-- uses: extract_candidates_in_batches, spending_lines
SELECT 'exam_candidates' AS table_name, column_name, row_count,
    row_count - filled AS missing_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM extract_candidates_in_batches)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'budget_spending' AS table_name, column_name, row_count,
    row_count - filled AS missing_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM spending_lines)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'municipalities' AS table_name, column_name, row_count,
    row_count - filled AS missing_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM municipalities)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'population_counts' AS table_name, column_name, row_count,
    row_count - filled AS missing_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM population_counts)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
UNION ALL
SELECT 'federal_states' AS table_name, column_name, row_count,
    row_count - filled AS missing_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM federal_states)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
