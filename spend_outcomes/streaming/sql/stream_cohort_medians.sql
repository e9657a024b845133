-- After its last row, the stream holds the medians of the whole cohort.
-- uses: cohort_medians
SELECT * FROM cohort_medians
