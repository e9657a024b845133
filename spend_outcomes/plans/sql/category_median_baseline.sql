-- Each category's median over its reported lines.
-- uses: build_spending_long
SELECT category, count(per_capita) AS value_count, median(per_capita) AS median_per_capita
FROM build_spending_long
WHERE category IS NOT NULL
GROUP BY category
