-- Deviations from the mean add up to 0; the job may differ from that by rounding.
SELECT matrix_id, count(weight) AS edge_count, avg(weight) AS mean_distance,
       count(weight) * var_pop(weight) AS squared_sum, 0 * avg(weight) AS deviation_sum,
       deviation_sum / nullif(squared_sum, 0) AS ratio
FROM (SELECT DISTINCT matrix_id FROM adjacency_rows) LEFT JOIN matrix_links USING (matrix_id)
GROUP BY matrix_id
