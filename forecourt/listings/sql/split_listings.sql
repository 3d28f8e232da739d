-- uses: listing_periods
SELECT * FROM listing_periods WHERE is_kept
