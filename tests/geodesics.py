"""Geodesics on WGS-84 by numerical integration, independent of the library's closed forms."""

import numpy as np

RADIUS_KM = 6378.137
ECCENTRICITY_SQUARED = 6.69437999014e-3


def geodesic_destination(lat, lng, heading, distance_km, steps=2000):
    """Return the latitude and longitude ``distance_km`` along a geodesic, integrated with RK4.

    Coordinates, headings and distances are arrays. Angles are in degrees.
    """
    lat, lng, heading = np.radians([lat, lng, heading])
    axis_scale = np.array([1, 1, 1 - ECCENTRICITY_SQUARED])[:, None]
    up = np.array([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])
    east = np.array([-np.sin(lng), np.cos(lng), np.zeros_like(lng)])
    position = (
        RADIUS_KM
        * up
        * axis_scale
        / np.sqrt(1 - ECCENTRICITY_SQUARED * np.sin(lat) ** 2)
    )
    velocity = np.sin(heading) * east + np.cos(heading) * np.cross(up, east, axis=0)

    def derivative(state):
        normal = state[0] / axis_scale
        return np.array(
            [
                state[1],
                -normal * (state[1] ** 2 / axis_scale).sum(0) / (normal**2).sum(0),
            ]
        )

    state, step = np.array([position, velocity]), np.asarray(distance_km) / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = state[0] / axis_scale
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
