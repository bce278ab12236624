"""Constants of the groundwater recipes: weather ranges, usage labels, seasons and names.

Values here must stay as written: bin labels are built from the edge text, and the usage
labels are matched byte for byte.
"""

from __future__ import annotations

from datetime import date

# Weather range edges, written as they appear in the range labels "lo-hi".
# Each range is [lo, hi); values outside the edges get no range.
TMIN_EDGES = ("-30", "5", "10", "15", "20", "40")
TMAX_EDGES = ("-10", "20", "30", "40", "60")
EVAP_EDGES = ("0", "2", "4", "6", "8", "10")
FROST_EDGES = ("0", "100", "1000", "1500")
RAIN_EDGES = ("0", "0.2", "1", "250")
RAD_EDGES = ("0", "500", "1000", "1500", "3500")
DIRECT_EDGES = ("0", "700", "1000", "2000", "5000")

# Vote threshold of the snow-flag fill: a cell votes 1 when its mean flag is above it.
SNOW_VOTE_THRESHOLD = 0.5

# Weather columns the weather block drops.
WEATHER_DROPPED = (
    "meteo_radiation_ir",
    "meteo_cloudiness",
    "meteo_wetting_duration",
    "meteo_amplitude_tn_tx",
    "meteo_snow_thickness_6h",
)

# Named usage counts: output column and the withdrawal usage label it counts, exact text.
NAMED_USAGES = (
    ("drinking_water_count", "Eau potable"),
    ("irrigation_count", "Irrigation"),
    ("industry_count", "Industrie et activités économiques"),
    ("energy_count", "Energie"),
    ("channels_count", "Canaux"),
    ("turbined_water_count", "Eau turbinée (barrage)"),
)

# Volume obtention mode whose share of the three sites is a feature.
MEASUREMENT_TYPE_LABEL = "Specific Type"

# Sentinel written into missing producer and measure-nature names.
UNKNOWN_SENTINEL = "inconnu"

# Seasons as lists of month numbers.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Calendar names that are never lagged, besides any name containing "trend".
NEVER_LAGGED = (
    "timestep",
    "weekdays",
    "day",
    "month",
    "day_of_month",
    "start_of_month",
    "days_in_month",
    "end_of_month",
    "day_of_year",
    "week_of_year",
)

# Target categories of the groundwater level.

# Rule-based stand-in prediction by month of the measurement date, used to exercise the
# evaluation operators without a model: months -> category; unreadable dates -> Average.
MONTH_STAND_IN = {
    1: "High", 2: "High", 3: "High",
    4: "Average", 5: "Average",
    6: "Low", 7: "Low",
    8: "Very Low", 9: "Very Low", 10: "Very Low",
    11: "Average", 12: "Average",
}
STAND_IN_DEFAULT = "Average"

# Sample size, hold-out share and seed of the main training job.
TRAINING_SAMPLE_ROWS = 500_000
HOLDOUT_SHARE = 0.2
SEED = 42

# Grid of the forest search: tree counts and depths, None meaning unlimited.
GRID_NUM_TREES = (100, 150)
GRID_MAX_DEPTHS = (None, 3, 10, 15)
GRID_FOLDS = 3

# Months whose level is forecast: the last month on record as a check, and the one after it.
FORECAST_MONTHS = (date(2023, 12, 1), date(2024, 1, 1))
