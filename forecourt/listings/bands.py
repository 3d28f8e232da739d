"""Age, mileage and price bands used in reports.

Market tables and the median baselines assign a boundary value to the lower band (right-closed).
Interval audits and the final evaluation assign it to the upper band (left-closed).
"""

from forecourt.functions.bands import Bands

# Band edges (in miles and dollars) and price labels shared by both conventions.
_MILEAGE_EDGES = (25_000, 50_000, 100_000, 150_000, 200_000)
_PRICE_EDGES = (5_000, 10_000, 20_000, 35_000, 50_000)
_PRICE_LABELS = (
    "Under $5k",
    "$5k-$10k",
    "$10k-$20k",
    "$20k-$35k",
    "$35k-$50k",
    "$50k+",
)

MARKET_AGE = Bands(
    edges=(3, 7, 12, 20),
    labels=("0-3 years", "4-7 years", "8-12 years", "13-20 years", "21+ years"),
    edge_goes_below=True,
)
MARKET_MILEAGE = Bands(
    edges=_MILEAGE_EDGES,
    labels=("0-25k", "25k-50k", "50k-100k", "100k-150k", "150k-200k", "200k+"),
    edge_goes_below=True,
)
BASELINE_PRICE = Bands(_PRICE_EDGES, _PRICE_LABELS, edge_goes_below=True)

SEGMENT_AGE = Bands(
    edges=(3, 6, 11, 16, 21),
    labels=(
        "0-2 years",
        "3-5 years",
        "6-10 years",
        "11-15 years",
        "16-20 years",
        "21+ years",
    ),
    edge_goes_below=False,
)
SEGMENT_MILEAGE = Bands(
    edges=_MILEAGE_EDGES,
    labels=("Under 25k", "25k-50k", "50k-100k", "100k-150k", "150k-200k", "200k+"),
    edge_goes_below=False,
)
SEGMENT_PRICE = Bands(_PRICE_EDGES, _PRICE_LABELS, edge_goes_below=False)
