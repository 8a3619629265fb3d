-- The variance under randomisation, in Cliff and Ord's form.
SELECT n, s0, s1, s2, b2 AS kurtosis, moran_i, expected_i,
       (k * ((k * k - 3 * k + 3) * s1 - k * s2 + 3 * s0 ** 2)
        - b2 * ((k * k - k) * s1 - 2 * k * s2 + 6 * s0 ** 2))
           / nullif((k - 1) * (k - 2) * (k - 3) * s0 ** 2, 0) - expected_i ** 2 AS variance,
       CASE WHEN variance > 0 THEN (moran_i - expected_i) / sqrt(variance) END AS z
FROM accident_globals
