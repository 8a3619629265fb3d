SELECT n, edge_count, coalesce(weights, 0) AS s0,
       n / weights * cross_products / nullif(m2, 0) AS moran_i,
       (n - 1) * squared_gaps / nullif(2 * weights * m2, 0) AS geary_c,
       products / nullif(total * total - squares, 0) AS general_g
FROM accident_globals,
     (SELECT count(*) AS edge_count, sum(weight) AS weights,
             sum(weight * di * dj) AS cross_products,
             sum(weight * (vi - vj) ** 2) AS squared_gaps, sum(weight * vi * vj) AS products
      FROM supplied_edges)
