-- uses: tidy_ads
SELECT * EXCLUDE is_valid FROM tidy_ads WHERE change_kind != 'remove' AND is_valid
