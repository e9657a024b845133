-- Each municipality's mean spending per inhabitant in the categories that it reports.
-- uses: usable_lines
SELECT entity_id, category, avg(per_capita) AS per_capita FROM usable_lines GROUP BY ALL
