SELECT label, low::DOUBLE AS low, high::DOUBLE AS high
FROM (
    VALUES
        ('Under $5k', '-inf', '5000'),
        ('$5k-$10k', '5000', '10000'),
        ('$10k-$20k', '10000', '20000'),
        ('$20k-$35k', '20000', '35000'),
        ('$35k-$50k', '35000', '50000'),
        ('$50k+', '50000', 'inf')
) AS bands(label, low, high)
