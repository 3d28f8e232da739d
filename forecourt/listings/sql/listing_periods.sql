-- uses: described_listings, split_boundaries
SELECT
    *,
    ['train', 'calibration', 'test'][period] AS split,
    vin IS NULL OR period = min(period) OVER (PARTITION BY vin) AS is_kept
FROM (
    SELECT
        *,
        CASE
            WHEN posting_date < (SELECT calibration_start FROM split_boundaries) THEN 1
            WHEN posting_date < (SELECT test_start FROM split_boundaries) THEN 2
            ELSE 3
        END AS period
    FROM described_listings
)
