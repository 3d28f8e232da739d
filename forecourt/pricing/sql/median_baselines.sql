-- uses: split_listings, segment_median_table
SELECT
    ad.id,
    ad.price,
    global_prediction,
    coalesce(detailed.median_price, by_age.median_price, by_maker.median_price, global_prediction)
        AS segment_prediction,
    coalesce(detailed.segment_level, by_age.segment_level, by_maker.segment_level, 'global')
        AS segment_level
FROM (
    SELECT *, (SELECT median(price) FROM split_listings WHERE split = 'train') AS global_prediction
    FROM split_listings
) AS ad
LEFT JOIN (FROM segment_median_table WHERE segment_level = 'detailed') AS detailed
    ON (detailed.manufacturer, detailed.model, detailed.vehicle_age_band)
        = (ad.manufacturer, ad.model, ad.vehicle_age_band)
LEFT JOIN (FROM segment_median_table WHERE segment_level = 'manufacturer_age') AS by_age
    ON (by_age.manufacturer, by_age.vehicle_age_band) = (ad.manufacturer, ad.vehicle_age_band)
LEFT JOIN (FROM segment_median_table WHERE segment_level = 'manufacturer') AS by_maker
    ON by_maker.manufacturer = ad.manufacturer
WHERE ad.split = 'test'
