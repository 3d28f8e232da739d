-- uses: timed_ads
SELECT
    count(*) AS row_count,
    count(*) - count(DISTINCT id) AS duplicate_ids,
    count(*) - count(posting_date) AS missing_posting_dates,
    min(posting_date) AS earliest_posting,
    max(posting_date) AS latest_posting
FROM timed_ads
WHERE update_id IS NULL
