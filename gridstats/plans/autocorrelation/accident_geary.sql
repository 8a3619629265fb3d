-- The variance under randomisation, in Cliff and Ord's form.
SELECT n, s0, geary_c, 1e0 AS expected_c,
       ((k - 1) * s1 * (k * k - 3 * k + 3 - (k - 1) * b2)
        - (k - 1) * s2 * (k * k + 3 * k - 6 - (k * k - k + 2) * b2) / 4
        + s0 ** 2 * (k * k - 3 - (k - 1) ** 2 * b2))
           / nullif(k * (k - 2) * (k - 3) * s0 ** 2, 0) AS variance,
       CASE WHEN variance > 0 THEN (geary_c - 1) / sqrt(variance) END AS z
FROM accident_globals
