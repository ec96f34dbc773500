WITH banded AS (
    SELECT source, processing_date, count(*) AS n,
           len([b FOR b IN [3, 10, 30, 100, 300, 1000, 3000, 10000] IF usd >= b]) AS band
    FROM valid_records GROUP BY source, processing_date, band
),
cells AS (
    SELECT day.source, day.processing_date, day.band,
           coalesce(sum(n) FILTER (banded.processing_date = day.processing_date), 0) AS today,
           coalesce(sum(n) FILTER (day.processing_date - banded.processing_date BETWEEN 1 AND 7), 0)
               AS usual
    FROM (SELECT DISTINCT source, processing_date, unnest(range(9)) AS band FROM banded) AS day
    LEFT JOIN banded ON banded.source IS NOT DISTINCT FROM day.source AND banded.band = day.band
    GROUP BY ALL
),
shares AS (
    SELECT *, (today + 0.5)::DOUBLE / (sum(today) OVER day + 4.5) AS p,
           (usual + 0.5)::DOUBLE / (sum(usual) OVER day + 4.5) AS q
    FROM cells WINDOW day AS (PARTITION BY source, processing_date)
)
SELECT source, processing_date, sum(today)::BIGINT AS tx_count,
       sum(usual)::BIGINT AS baseline_count,
       CASE WHEN sum(usual) > 0 THEN sum((p - q) * ln(p / q)) END AS stability_index
FROM shares GROUP BY ALL
