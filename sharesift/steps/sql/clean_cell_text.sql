-- uses: cell_values
SELECT text, count(*) AS cells, cleaned AS cell_value
FROM cell_values
WHERE cleaned IS DISTINCT FROM text
GROUP BY ALL
