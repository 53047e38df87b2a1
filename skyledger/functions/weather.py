"""Physical quantities derived from weather measures."""

from skyledger.functions.sql import double
from skyledger.functions.stats import clip

# Magnus coefficients for water vapour; MAGNUS_B is in degrees Celsius.
MAGNUS_A, MAGNUS_B = 17.27, 237.7

# Rothfusz heat index terms in degrees Celsius: (coefficient, temperature exponent, humidity exponent).
HEAT_INDEX_TERMS = (
    (-8.78469475556, 0, 0),
    (1.61139411, 1, 0),
    (2.33854883889, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.0164248277778, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)

RAIN_THRESHOLD_MM = 0.1


def dew_point(celsius: str, humidity: str) -> str:
    """Compute the dew point in degrees Celsius. Humidity is clipped to 1-100% so its logarithm is defined."""
    a, b = double(MAGNUS_A), double(MAGNUS_B)
    gamma = f"(try_divide({a} * {celsius}, {b} + {celsius}) + ln({clip(humidity, 1, 100)} / 100))"
    return f"try_divide({b} * {gamma}, {a} - {gamma})"


def heat_index(celsius: str, humidity: str) -> str:
    """Compute the heat index in degrees Celsius. It is a model feature, so it is evaluated at all temperatures."""
    return " + ".join(
        " * ".join(
            [
                double(coefficient),
                *[celsius] * celsius_power,
                *[humidity] * humidity_power,
            ]
        )
        for coefficient, celsius_power, humidity_power in HEAT_INDEX_TERMS
    )


def eastward_wind(speed: str, direction_deg: str) -> str:
    """Compute the u component of a wind blowing from the compass bearing ``direction_deg``."""
    return f"-{speed} * sin(radians({direction_deg}))"


def northward_wind(speed: str, direction_deg: str) -> str:
    """Compute the v component of a wind blowing from the compass bearing ``direction_deg``."""
    return f"-{speed} * cos(radians({direction_deg}))"


def is_rainy(precip_mm: str, margin: float = 0.0) -> str:
    """Return 1 if precipitation exceeds the rain threshold by more than ``margin``, else 0 (including for null)."""
    return f"IF({precip_mm} > {double(RAIN_THRESHOLD_MM + margin)}, 1, 0)"
