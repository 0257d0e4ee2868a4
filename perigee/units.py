"""Conversion factors for the units of measurement used in the feed."""

KM_PER_METRE = 0.001
KM_PER_FOOT = 0.0003048
KM_PER_MILE = 1.609344
KM_PER_LUNAR_DISTANCE = 384_400.0
KM_PER_ASTRONOMICAL_UNIT = 149_597_870.7
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Base column -> {equivalent column in another unit: factor that converts it to the base unit}.
UNIT_CONVERSIONS = {
    "estimated_diameter_min_km": {
        "estimated_diameter_meters_min": KM_PER_METRE,
        "estimated_diameter_miles_min": KM_PER_MILE,
        "estimated_diameter_feet_min": KM_PER_FOOT,
    },
    "estimated_diameter_max_km": {
        "estimated_diameter_meters_max": KM_PER_METRE,
        "estimated_diameter_miles_max": KM_PER_MILE,
        "estimated_diameter_feet_max": KM_PER_FOOT,
    },
    "relative_velocity_km_per_sec": {
        "relative_velocity_km_per_hour": 1 / SECONDS_PER_HOUR,
        "relative_velocity_miles_per_hour": KM_PER_MILE / SECONDS_PER_HOUR,
    },
    "miss_distance_kilometers": {
        "miss_distance_astronomical": KM_PER_ASTRONOMICAL_UNIT,
        "miss_distance_lunar": KM_PER_LUNAR_DISTANCE,
        "miss_distance_miles": KM_PER_MILE,
    },
}
