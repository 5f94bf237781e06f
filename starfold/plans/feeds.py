"""The two bundled trip feeds: street-hail green taxis and high-volume
for-hire vehicles (fhvhv), with their code dimensions, lookups, fact column
order and warehouse load types."""

from __future__ import annotations

from starfold.spec import CodeDimension, FeedSpec, FileDimension, Lookup, LoadColumn

# File dimensions shared by both feeds.
ZONES = FileDimension("zone", id_column="LOCATIONID", key_column="TAXI_ZONE_KEY")
CALENDAR = FileDimension("calendar", id_column="FULL_DATE", key_column="DATE_KEY")

# Vendor codes of the green feed: (key, id, name).
VENDOR = CodeDimension(
    "vendor", "VENDOR_KEY", "VENDOR_ID", "VENDOR_NAME", "int",
    ((1, 1, "Creative Mobile Technologies, LLC"), (2, 2, "VeriFone Inc.")),
)

# Trip types of the green feed: (key, id, name).
TRIP_TYPE = CodeDimension(
    "trip_type", "TRIP_TYPE_KEY", "TRIP_TYPE_ID", "TRIP_TYPE_NAME", "int",
    ((1, 1, "Street-hail"), (2, 2, "Dispatch")),
)

# Rate codes of the green feed: (key, id, effect).
RATE_CODE = CodeDimension(
    "rate_code", "RATE_CODE_KEY", "RATE_CODE_ID", "RATE_CODE_EFFECT", "int",
    (
        (1, 1, "Standard rate"),
        (2, 2, "JFK"),
        (3, 3, "Newark"),
        (4, 4, "Nassau or Westchester"),
        (5, 5, "Negotiated fare"),
        (6, 6, "Group ride"),
    ),
)

# Payment types of the green feed: (key, id, name).
PAYMENT_TYPE = CodeDimension(
    "payment_type", "PAYMENT_TYPE_KEY", "PAYMENT_TYPE_ID", "PAYMENT_TYPE_NAME", "int",
    (
        (1, 1, "Credit card"),
        (2, 2, "Cash"),
        (3, 3, "No charge"),
        (4, 4, "Dispute"),
        (5, 5, "Unknown"),
        (6, 6, "Voided trip"),
    ),
)

# High-volume licence codes: (key, licence number, company).
LICENCE = CodeDimension(
    "licence", "HVFHS_LICENSE_KEY", "HVFHS_LICENSE_ID", "HVFHS_LICENSE_NAME", "string",
    ((1, "HV0002", "Juno"), (2, "HV0003", "Uber"), (3, "HV0004", "Via"), (4, "HV0005", "Lyft")),
)

LICENCE_CODES = tuple(member[1] for member in LICENCE.members)

DEC = "decimal(38,0)"
DBL = "double"
STR = "string"
TS = "timestamp_ntz"

GREEN = FeedSpec(
    name="green",
    raw_schema=(
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
        "passenger_count double, trip_distance double, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
        "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
        "congestion_surcharge double, load_date date, landed_at timestamp_ntz"
    ),
    lookups=(
        Lookup("VENDOR_KEY", "VENDORID", "vendor"),
        Lookup("TRIP_TYPE_KEY", "TRIP_TYPE", "trip_type"),
        Lookup("RATE_CODE_KEY", "RATECODEID", "rate_code"),
        Lookup("PAYMENT_TYPE_KEY", "PAYMENT_TYPE", "payment_type"),
        Lookup("PICK_UP_LOCATION_KEY", "PULOCATIONID", "zone"),
        Lookup("DROP_OFF_LOCATION_KEY", "DOLOCATIONID", "zone"),
        Lookup("LPEP_PICKUP_DATE_KEY", "LPEP_PICKUP_DATETIME", "calendar", by_day=True),
        Lookup("LPEP_DROPOFF_DATE_KEY", "LPEP_DROPOFF_DATETIME", "calendar", by_day=True),
    ),
    carried=(
        "LPEP_PICKUP_DATETIME", "LPEP_DROPOFF_DATETIME", "STORE_AND_FWD_FLAG",
        "PASSENGER_COUNT", "TRIP_DISTANCE", "FARE_AMOUNT", "EXTRA", "MTA_TAX",
        "EHAIL_FEE", "IMPROVEMENT_SURCHARGE", "TIP_AMOUNT", "TOLLS_AMOUNT", "TOTAL_AMOUNT",
    ),
    fact_order=(
        "VENDOR_KEY", "LPEP_PICKUP_DATE_KEY", "LPEP_DROPOFF_DATE_KEY",
        "PICK_UP_LOCATION_KEY", "DROP_OFF_LOCATION_KEY", "RATE_CODE_KEY",
        "TRIP_TYPE_KEY", "PAYMENT_TYPE_KEY",
        "LPEP_PICKUP_DATETIME", "LPEP_DROPOFF_DATETIME", "STORE_AND_FWD_FLAG",
        "PASSENGER_COUNT", "TRIP_DISTANCE", "FARE_AMOUNT", "EXTRA", "MTA_TAX",
        "EHAIL_FEE", "IMPROVEMENT_SURCHARGE", "TIP_AMOUNT", "TOLLS_AMOUNT", "TOTAL_AMOUNT",
    ),
    load_columns=(
        LoadColumn("VENDOR_KEY", DEC),
        LoadColumn("LPEP_PICKUP_DATE_KEY", DEC),
        LoadColumn("LPEP_DROPOFF_DATE_KEY", DEC),
        LoadColumn("LPEP_PICKUP_DATETIME", TS),
        LoadColumn("LPEP_DROPOFF_DATETIME", TS),
        LoadColumn("RATE_CODE_KEY", DEC),
        LoadColumn("PICK_UP_LOCATION_KEY", DEC),
        LoadColumn("DROP_OFF_LOCATION_KEY", DEC),
        LoadColumn("PAYMENT_TYPE_KEY", DEC),
        LoadColumn("TRIP_TYPE_KEY", DEC),
        LoadColumn("PASSENGER_COUNT", DEC),
        LoadColumn("TRIP_DISTANCE", DBL),
        LoadColumn("STORE_AND_FWD_FLAG", STR),
        LoadColumn("FARE_AMOUNT", DBL),
        LoadColumn("EXTRA", DBL),
        LoadColumn("EHAIL_FEE", DEC),
        LoadColumn("MTA_TAX", DBL),
        LoadColumn("TIP_AMOUNT", DBL),
        LoadColumn("TOLLS_AMOUNT", DBL),
        LoadColumn("IMPROVEMENT_SURCHARGE", DBL),
        LoadColumn("TOTAL_AMOUNT", DBL),
    ),
    pickup_column="lpep_pickup_datetime",
    output_files=None,
    code_dimensions=(VENDOR, TRIP_TYPE, RATE_CODE, PAYMENT_TYPE),
)

FHVHV = FeedSpec(
    name="fhvhv",
    raw_schema=(
        "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
        "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, trip_miles double, trip_time bigint, base_passenger_fare double, "
        "tolls double, bcf double, sales_tax double, congestion_surcharge double, "
        "airport_fee double, tips double, driver_pay double, shared_request_flag string, "
        "shared_match_flag string, access_a_ride_flag string, wav_request_flag string, "
        "wav_match_flag string, load_date date, landed_at timestamp_ntz"
    ),
    lookups=(
        Lookup("HVFHS_LICENSE_KEY", "HVFHS_LICENSE_NUM", "licence"),
        Lookup("PICK_UP_LOCATION_KEY", "PULOCATIONID", "zone"),
        Lookup("DROP_OFF_LOCATION_KEY", "DOLOCATIONID", "zone"),
        Lookup("REQUEST_DATE_KEY", "REQUEST_DATETIME", "calendar", by_day=True, required=False),
        Lookup("ON_SCENE_DATE_KEY", "ON_SCENE_DATETIME", "calendar", by_day=True, required=False),
        Lookup("PICKUP_DATE_KEY", "PICKUP_DATETIME", "calendar", by_day=True, required=False),
        Lookup("DROPOFF_DATE_KEY", "DROPOFF_DATETIME", "calendar", by_day=True, required=False),
    ),
    carried=(
        "PICKUP_DATETIME", "DROPOFF_DATETIME", "REQUEST_DATETIME", "ON_SCENE_DATETIME",
        "DISPATCHING_BASE_NUM", "ORIGINATING_BASE_NUM", "TRIP_MILES", "TRIP_TIME",
        "BASE_PASSENGER_FARE", "TOLLS", "BCF", "SALES_TAX", "CONGESTION_SURCHARGE",
        "AIRPORT_FEE", "TIPS", "DRIVER_PAY", "SHARED_REQUEST_FLAG", "SHARED_MATCH_FLAG",
        "ACCESS_A_RIDE_FLAG", "WAV_REQUEST_FLAG", "WAV_MATCH_FLAG",
    ),
    fact_order=(
        "HVFHS_LICENSE_KEY", "PICK_UP_LOCATION_KEY", "DROP_OFF_LOCATION_KEY",
        "REQUEST_DATE_KEY", "ON_SCENE_DATE_KEY", "PICKUP_DATE_KEY", "DROPOFF_DATE_KEY",
        "PICKUP_DATETIME", "DROPOFF_DATETIME", "REQUEST_DATETIME", "ON_SCENE_DATETIME",
        "DISPATCHING_BASE_NUM", "ORIGINATING_BASE_NUM", "TRIP_MILES", "TRIP_TIME",
        "BASE_PASSENGER_FARE", "TOLLS", "BCF", "SALES_TAX", "CONGESTION_SURCHARGE",
        "AIRPORT_FEE", "TIPS", "DRIVER_PAY", "SHARED_REQUEST_FLAG", "SHARED_MATCH_FLAG",
        "ACCESS_A_RIDE_FLAG", "WAV_REQUEST_FLAG", "WAV_MATCH_FLAG",
    ),
    load_columns=(
        LoadColumn("HVFHS_LICENSE_KEY", STR),
        LoadColumn("DISPATCHING_BASE_NUM", STR),
        LoadColumn("ORIGINATING_BASE_NUM", STR),
        LoadColumn("REQUEST_DATETIME", TS),
        LoadColumn("ON_SCENE_DATETIME", TS),
        LoadColumn("PICKUP_DATETIME", TS),
        LoadColumn("DROPOFF_DATETIME", TS),
        LoadColumn("PICKUP_DATE_KEY", DEC),
        LoadColumn("DROPOFF_DATE_KEY", DEC),
        LoadColumn("REQUEST_DATE_KEY", DEC),
        LoadColumn("ON_SCENE_DATE_KEY", DEC),
        LoadColumn("PICK_UP_LOCATION_KEY", DEC),
        LoadColumn("DROP_OFF_LOCATION_KEY", DEC),
        LoadColumn("TRIP_MILES", DBL),
        LoadColumn("TRIP_TIME", DEC),
        LoadColumn("BASE_PASSENGER_FARE", DBL),
        LoadColumn("TOLLS", DBL),
        LoadColumn("BCF", DBL),
        LoadColumn("SALES_TAX", DBL),
        LoadColumn("CONGESTION_SURCHARGE", DBL),
        LoadColumn("AIRPORT_FEE", DBL),
        LoadColumn("TIPS", DBL),
        LoadColumn("DRIVER_PAY", DBL),
        LoadColumn("SHARED_REQUEST_FLAG", STR),
        LoadColumn("SHARED_MATCH_FLAG", STR),
        LoadColumn("ACCESS_A_RIDE_FLAG", STR),
        LoadColumn("WAV_REQUEST_FLAG", STR),
        LoadColumn("WAV_MATCH_FLAG", STR),
    ),
    pickup_column="pickup_datetime",
    output_files=10,
    code_dimensions=(LICENCE,),
)

FEEDS = {"green": GREEN, "fhvhv": FHVHV}

# Which source table lands each feed.
FEED_TABLES = {"green": "green_trips", "fhvhv": "hv_trips"}
