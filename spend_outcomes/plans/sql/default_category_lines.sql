-- The long rows of the seven default categories.
-- uses: build_spending_long
SELECT *
FROM build_spending_long
WHERE category IN ('Educação', 'Saúde', 'Urbanismo', 'Assistência Social', 'Cultura',
    'Administração', 'Saneamento Básico')
