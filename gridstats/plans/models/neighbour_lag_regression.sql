WITH terms AS (
    SELECT a.cell_id, ln(1 + u.v) AS y, ln(1 + a.v) AS own,
           coalesce((SELECT avg(ln(1 + vj)) FROM map_pairs p
                     WHERE p.map = 'accident' AND p.src = a.cell_id), 0) AS lag
    FROM accident_cells a JOIN map_cells u ON u.cell_id = a.cell_id AND u.map = 'sufferer'
),
fit AS (
    SELECT count(*) AS n, var_pop(y) AS spread,
           nullif(var_pop(own) * var_pop(lag) - covar_pop(own, lag) ** 2, 0) AS determinant,
           (covar_pop(own, y) * var_pop(lag) - covar_pop(lag, y) * covar_pop(own, lag))
               / determinant AS own_slope,
           (covar_pop(lag, y) * var_pop(own) - covar_pop(own, y) * covar_pop(own, lag))
               / determinant AS lag_slope,
           avg(y) - own_slope * avg(own) - lag_slope * avg(lag) AS intercept
    FROM terms
),
residuals AS (
    SELECT cell_id, y - intercept - own_slope * own - lag_slope * lag AS e FROM terms, fit
)
SELECT n, intercept, own_slope, lag_slope, 1 - unexplained / nullif(spread, 0) AS r_squared,
       (SELECT avg(a.e * b.e) FROM neighbours
        JOIN residuals a ON a.cell_id = src JOIN residuals b ON b.cell_id = dst)
           / nullif(unexplained, 0) AS residual_i
FROM fit, (SELECT avg(e * e) AS unexplained FROM residuals)
