-- uses: white_space
-- Each way in which a sound VIN was written, with its canonical form.
SELECT vin, canonical
FROM (SELECT DISTINCT vin, upper(trim(vin, (FROM white_space))) AS canonical FROM listings)
WHERE length(canonical) = 17 AND replace(canonical, canonical[1], '') != ''
