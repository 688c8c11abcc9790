"""Schemas and file formats of the raw tables, with columns in export order."""

from farelane.sources.files import CSV_WITH_HEADER, TSV, TSV_WITH_HEADER

_PERSON_FIELDS = """
    id string, birth_date date, start_date date, first_name string, last_name string, sex string,
    ethnicity string, student int, home_block string, home_lat decimal(9,6), home_lon decimal(9,6)
"""

RAW_SCHEMAS = {
    "drivers": f"""
        {_PERSON_FIELDS}, vehicle_make string, vehicle_model string, vehicle_year int,
        vehicle_color string, vehicle_grand int, vehicle_noir int, vehicle_elite int,
        rides int, stars int
    """,
    "riders": f"{_PERSON_FIELDS}, work_lat decimal(9,6), work_lon decimal(9,6)",
    "rides": """
        id string, driver_id string, rider_id string, date_time string, utc_offset int,
        service string, origin_lat decimal(9,6), origin_lon decimal(9,6), dest_lat decimal(9,6),
        dest_lon decimal(9,6), distance int, duration int, cancelled int, star_rating int
    """,
    "ride_routes": """
        ride_id string, step_id string, lat decimal(9,6), lon decimal(9,6),
        distance int, duration int
    """,
    "ride_reviews": "ride_id string, review string",
    "weather": """
        station_id string, obs_date date,
        max_temperaturef int, mean_temperaturef int, min_temperaturef int,
        max_dew_pointf int, meandew_pointf int, min_dewpointf int,
        max_humidity int, mean_humidity int, min_humidity int,
        max_sea_level_pressurein decimal(4,2), mean_sea_level_pressurein decimal(4,2),
        min_sea_level_pressurein decimal(4,2),
        max_visibilitymiles int, mean_visibilitymiles int, min_visibilitymiles int,
        max_wind_speedmph int, mean_wind_speedmph int, max_gust_speedmph int,
        precipitationin string, cloudcover int, events string, winddirdegrees int
    """,
    "demographics": "block_group string, median_income int, median_age decimal(3,1)",
    "data_scientists": "employee_id bigint, first_name string, last_name string, office_id bigint",
    "offices": "office_id bigint, city string, postal_code string",
    "access_logs": "line string",
    "posts": "line string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
}

RAW_FORMATS = {
    "drivers": CSV_WITH_HEADER,
    "riders": CSV_WITH_HEADER,
    "rides": CSV_WITH_HEADER,
    "ride_routes": TSV,
    "ride_reviews": TSV,
    "weather": CSV_WITH_HEADER,
    "demographics": TSV_WITH_HEADER,
}

# Service tiers; a ride with a null service was booked at the first tier.
SERVICES = ("Car", "Noir", "Grand", "Elite")
DEFAULT_SERVICE = SERVICES[0]

TRIP_COORDINATES = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
