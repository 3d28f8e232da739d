"""Numeric expressions. Several rely on Spark ordering NaN above infinity."""

EARTH_RADIUS_KM = 6371
BUCKETS_PER_LOG_UNIT = 512


def is_finite(value: str) -> str:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, double(NULL))"


def format_integer(value: str) -> str:
    """Format the floor of a double as exact decimal digits; null if negative or not finite.

    Casting and formatting round large doubles to 17 digits. To avoid this, the leading bits are
    repeatedly doubled in 18-digit limbs. A doubled limb is even, so carries never cascade.
    """
    base, num_limbs = 10**18, 18
    doublings = f"(int(log2({value})) - 55)"
    initial = f"array_append(array_repeat(0L, {num_limbs - 1}), bigint({value} / pow(2, {doublings})))"
    doubled = f"2 * limb % {base} + coalesce(2 * get(limbs, place + 1) DIV {base}, 0)"
    limbs = (
        f"aggregate(sequence(1, {doublings}), {initial},"
        f" (limbs, turn) -> transform(limbs, (limb, place) -> {doubled}))"
    )
    digits = f"array_join(transform({limbs}, limb -> lpad(string(limb), 18, '0')), '')"
    return (
        f"CASE WHEN {value} < 0 THEN NULL WHEN {value} < 1e18 THEN string(bigint({value}))"
        f" WHEN {is_finite(value)} THEN trim(LEADING '0' FROM {digits}) END"
    )


def format_decimal(value: str) -> str:
    """Format a double without scientific notation, as a string that round-trips exactly."""
    mantissa = f"substring_index(string(abs({value})), 'E', 1)"
    digits = f"replace({mantissa}, '.', '')"
    point_pos = f"(int(substring_index(string({value}), 'E', -1)) + 1)"
    large = f"concat(rpad({digits}, {point_pos}, '0'), '.', substring({digits}, {point_pos} + 1), '0')"
    small = f"concat('0.', repeat('0', -{point_pos}), {digits})"
    formatted = (
        f"concat(if({value} < 0, '-', ''), if({point_pos} > 0, {large}, {small}))"
    )
    return f"if(contains(string({value}), 'E'), {formatted}, string({value}))"


def magnitude_bucket(value: str, subdivisions: int = 1) -> str:
    """Return an order-preserving, log-scale bucket index; each bucket is about 0.2% wide.

    Values between 0 and a million fall into at most 7,100 buckets, so the bucket table stays small
    regardless of row count, and no pass over the data is needed to choose the boundaries.
    For values concentrated in a narrow range, use ``subdivisions`` to split each bucket further.
    """
    return f"floor(signum({value}) * log1p(abs({value})) * {BUCKETS_PER_LOG_UNIT * subdivisions})"


def id_bucket(id_expr: str) -> str:
    """Return an order-preserving bucket index for an id; each bucket holds at most 16,384 ids."""
    return f"shiftright({id_expr}, 14)"


def great_circle_km(lat: str, long: str, other_lat: str, other_long: str) -> str:
    """Return the haversine distance in kilometres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat}))"
        f" * cos(radians({other_lat})) * pow(sin(radians({other_long} - {long}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the sum just above 1, where asin returns NaN.
    return f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)"
