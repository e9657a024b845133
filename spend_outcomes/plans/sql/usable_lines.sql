-- The long rows that have both a category and a value.
-- uses: build_spending_long
SELECT * FROM build_spending_long WHERE category IS NOT NULL AND per_capita IS NOT NULL
