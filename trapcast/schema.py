"""Input table schemas and the groups of weather measures used by the models."""

STATION_DAY_KEY = ("station", "obs_date")
DISTRICT_DAY_KEY = ("district", "obs_date")
LABEL_COLUMN = "wnv_present"
FLAG_COLUMNS = ("flag_1", "flag_2", "flag_3", "flag_4", "flag_5", "flag_6")

# Maps each raw string column of a weather report to its CSV header name, in feed order.
WEATHER_CELL_HEADERS = {
    "tmax": "Tmax",
    "tmin": "Tmin",
    "tavg": "Tavg",
    "depart": "Depart",
    "dew_point": "DewPoint",
    "wet_bulb": "WetBulb",
    "heat": "Heat",
    "cool": "Cool",
    "sunrise": "Sunrise",
    "sunset": "Sunset",
    "code_sum": "CodeSum",
    "snow_depth": "Depth",
    "water1": "Water1",
    "snow_fall": "SnowFall",
    "precip_total": "PrecipTotal",
    "stn_pressure": "StnPressure",
    "sea_level": "SeaLevel",
    "result_speed": "ResultSpeed",
    "result_dir": "ResultDir",
    "avg_speed": "AvgSpeed",
}
WEATHER_CELLS = tuple(WEATHER_CELL_HEADERS)

# Sentinel values for missing data and for trace precipitation (too little to measure).
MISSING_MARKERS = ("M", "-")
TRACE_MARKER = "T"

# All numeric weather columns, and the subset that may contain the trace marker.
MEASURES = tuple(
    column
    for column in WEATHER_CELLS
    if column not in ("code_sum", "snow_depth", "water1")
)
TRACE_MEASURES = ("snow_fall", "precip_total")

# Measures in the current-weather and forecasting tables.
CORE_MEASURES = (
    "tmax",
    "tmin",
    "tavg",
    "depart",
    "dew_point",
    "stn_pressure",
    "sea_level",
    "result_speed",
    "avg_speed",
)
FORECAST_MEASURES = tuple(
    name
    for name in MEASURES
    if name in (*CORE_MEASURES, "wet_bulb", "precip_total", "result_dir")
)

# Measures used by the same-day and lagged models, in feature order.
SAME_DAY_MEASURES = ("tmax", "tmin", "depart", "dew_point", "stn_pressure")
LAGGED_MEASURES = (
    "tmax",
    "tmin",
    "tavg",
    "dew_point",
    "wet_bulb",
    "precip_total",
    "depart",
)

_REPORT_SCHEMA = "station bigint, obs_date date, " + ", ".join(
    f"{column} string" for column in WEATHER_CELLS
)
_OBSERVATION_SCHEMA = (
    "obs_date date, address string, species string, block_no int, street string, trap string, "
    "address_number_and_street string, latitude double, longitude double, address_accuracy double"
)
_CSV_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

TABLE_SCHEMAS = {
    "stations": "station bigint, district bigint, latitude double, longitude double",
    "weather": f"reading_id bigint, {_REPORT_SCHEMA}",
    "weather_updates": f"update_id bigint, {_REPORT_SCHEMA}",
    "trap_results": f"result_id bigint, {_OBSERVATION_SCHEMA}, num_mosquitos int, {LABEL_COLUMN} int",
    "trap_requests": f"request_id bigint, {_OBSERVATION_SCHEMA}",
    "weather_csv": _CSV_LINES_SCHEMA,
    "results_csv": _CSV_LINES_SCHEMA,
    "requests_csv": _CSV_LINES_SCHEMA,
    "species_flags": "species string, "
    + ", ".join(f"{flag} int" for flag in FLAG_COLUMNS),
    "model_terms": (
        "feature_name string, feature_no bigint, center double, spread double, weight double"
    ),
}
