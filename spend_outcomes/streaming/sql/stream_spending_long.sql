-- After its last row, the stream holds the whole long table.
-- uses: build_spending_long
SELECT * FROM build_spending_long
