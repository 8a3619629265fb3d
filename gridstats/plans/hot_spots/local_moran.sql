SELECT cell_id, v::BIGINT AS point_count,
       neighbour_sum / nullif(neighbour_count, 0) AS neighbour_mean,
       d * (neighbour_mean - mean) / nullif(m2 / n, 0) AS local_i,
       CASE WHEN neighbour_count > 0
            THEN if(v > mean, 'H', 'L') || if(neighbour_mean > mean, 'H', 'L') END AS quadrant
FROM accident_cells
