WITH calls AS (
    SELECT *, createddatetime > lag(createddatetime) OVER (
                  PARTITION BY addresscode ORDER BY createddatetime) + INTERVAL 30 MINUTES AS opens
    FROM cards
    WHERE createddatetime IS NOT NULL AND addresscode <> ''
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY addresscode ORDER BY createddatetime) AS burst
    FROM calls
)
SELECT addresscode, min(createddatetime) AS first_created, max(createddatetime) AS last_created,
       count(*) AS card_count, min(id) AS first_id
FROM numbered
GROUP BY addresscode, burst
HAVING card_count >= 3
