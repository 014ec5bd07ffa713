"""Source schema for trip records, and column groups shared across tables."""

from farehouse.operators.conversion import FieldMapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 17 fields of a yellow-cab trip record: source name, bronze name and bronze type.
TRIP_FIELDS = (
    FieldMapping("vendorID", "vendor_id", "bigint"),
    FieldMapping("tpepPickupDateTime", PICKUP, "timestamp_ntz"),
    FieldMapping("tpepDropoffDateTime", DROPOFF, "timestamp_ntz"),
    FieldMapping("passengerCount", "passenger_count", "bigint"),
    FieldMapping("tripDistance", "trip_distance", "double"),
    FieldMapping("rateCodeId", "rate_code_id", "bigint"),
    FieldMapping("storeAndFwdFlag", "store_and_fwd_flag", "string"),
    FieldMapping("puLocationId", "pu_location_id", "bigint"),
    FieldMapping("doLocationId", "do_location_id", "bigint"),
    FieldMapping("paymentType", "payment_type", "bigint"),
    FieldMapping("fareAmount", "fare_amount", "double"),
    FieldMapping("extra", "extra", "double"),
    FieldMapping("mtaTax", "mta_tax", "double"),
    FieldMapping("tipAmount", "tip_amount", "double"),
    FieldMapping("tollsAmount", "tolls_amount", "double"),
    FieldMapping("improvementSurcharge", "improvement_surcharge", "double"),
    FieldMapping("totalAmount", "total_amount", "double"),
)

TRIP_COLUMNS = {field.target: field.sql_type for field in TRIP_FIELDS}

# Row lineage: the staged source file and the row's position in it.
LINEAGE_COLUMNS = {"file_path": "string", "file_row": "bigint"}

# Typical schema of a staged file: codes and one amount arrive as strings.
SOURCE_SCHEMA = {field.source: field.sql_type for field in TRIP_FIELDS} | {
    "vendorID": "string",
    "passengerCount": "int",
    "puLocationId": "string",
    "doLocationId": "string",
    "paymentType": "string",
    "improvementSurcharge": "string",
}

# Fare model features, in coefficient order.
FEATURE_COLUMNS = {
    "pickup_hour": "bigint",
    "pickup_day_of_week": "bigint",
    "trip_distance": "double",
    "passenger_count": "bigint",
    "trip_duration_minutes": "bigint",
}

# Display names for weekday numbers and the meter's payment codes.
DAY_NAMES = {
    0: "Sunday",
    1: "Monday",
    2: "Tuesday",
    3: "Wednesday",
    4: "Thursday",
    5: "Friday",
    6: "Saturday",
}
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
