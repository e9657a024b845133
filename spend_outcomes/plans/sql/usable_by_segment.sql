-- The segments' long rows that have both a category and a value.
-- uses: long_by_segment
SELECT * FROM long_by_segment WHERE category IS NOT NULL AND per_capita IS NOT NULL
