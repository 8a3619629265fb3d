-- The variance under randomisation, in Getis and Ord's form.
SELECT n, s0, general_g, s0 / nullif(n * (n - 1), 0) AS expected_g,
       (((k * k - 3 * k + 3) * s1 - k * s2 + 3 * s0 ** 2) * squares ** 2
        - ((k * k - k) * s1 - 2 * k * s2 + 6 * s0 ** 2) * fourths
        - (2 * k * s1 - (k + 3) * s2 + 6 * s0 ** 2) * total ** 2 * squares
        + (4 * (k - 1) * s1 - 2 * (k + 1) * s2 + 8 * s0 ** 2) * total * cubes
        + (s1 - s2 + s0 ** 2) * total ** 4)
           / nullif((total ** 2 - squares) ** 2 * k * (k - 1) * (k - 2) * (k - 3) * sign(s0), 0)
           - expected_g ** 2 AS variance,
       CASE WHEN variance > 0 THEN (general_g - expected_g) / sqrt(variance) END AS z
FROM accident_globals
