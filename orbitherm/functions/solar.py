"""Expressions for the solar energy incident on a spacecraft's surfaces."""

# The energy that a surface facing the Sun would receive at a distance of one kilometre.
PEAK_ENERGY = 2e17


def cos_degrees(angle: str) -> str:
    """Compute the cosine of an angle given in degrees."""
    return f"cos(radians({angle}))"


def energy_received(angle: str, distance_km: str) -> str:
    """Compute the energy at a given Sun angle by the inverse-square law, or null at distance 0."""
    return f"try_divide({PEAK_ENERGY} * {cos_degrees(angle)}, {distance_km} * {distance_km})"
