"""Parcel-delivery domain constants shared by all jobs."""

CATEGORICAL_COLUMNS = (
    "delivery_partner",
    "package_type",
    "vehicle_type",
    "delivery_mode",
    "region",
    "weather_condition",
)
# Measures available at booking time, followed by the full set of measures.
ORDER_MEASURES = ("distance_km", "package_weight_kg", "delivery_cost")
MEASURES = (*ORDER_MEASURES, "delivery_rating")

# A prediction is for either a completed historical delivery or an order in the daily batch.
HIST = "hist"
DAILY = "daily"
EPOCHS = (HIST, DAILY)

# Labels for severity codes 0 to 3.
SEVERITY_LABELS = ("No Delay", "Short (1-2h)", "Medium (3-5h)", "Long (6+h)")
# Severity codes for delayed orders, keyed by the label used in column names.
DELAY_SEVERITIES = {"short": 1, "medium": 2, "long": 3}

# Label encoding and ordinal encodings, keyed by trimmed, lower-cased value.
DELAYED_FLAG = {"yes": 1, "no": 0}
WEATHER_SEVERITY = {
    "clear": 0,
    "hot": 1,
    "cold": 1,
    "foggy": 2,
    "rainy": 3,
    "stormy": 4,
}
MODE_URGENCY = {"standard": 1, "two day": 2, "express": 3, "same day": 4}
VEHICLE_CAPACITY = {"bike": 1, "ev": 2, "van": 3, "truck": 4}

# Daily analysis steps in execution order, each mapped to all of its upstream dependencies.
STEP_DEPENDENCIES = {
    "predict": (),
    "diagnose": ("predict",),
    "simulate": ("predict",),
    "recommend": ("predict", "diagnose"),
    "email": ("predict",),
}

SEED = 42
