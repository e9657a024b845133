-- After its last row, the stream holds each cell's latest revision.
-- uses: latest_revisions
SELECT * FROM latest_revisions
