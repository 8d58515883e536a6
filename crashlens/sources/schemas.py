"""Declared schemas of the raw inputs and of the typed stage tables.

Inputs are read with these schemas, never by inference, so a column that is
renamed or retyped upstream fails loudly at the scan.
"""

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """StructType of a ``name type, name type`` list of flat columns (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# One line per delivered crash report, as it arrives.
CRASH_RECORDS = _struct(
    "COLLISION_ID bigint, CRASH_DATE string, CRASH_TIME string, BOROUGH string, ZIP_CODE string, "
    "LATITUDE double, LONGITUDE double, LOCATION string, ON_STREET_NAME string, "
    "CROSS_STREET_NAME string, OFF_STREET_NAME string, NUMBER_OF_PERSONS_INJURED string, "
    "NUMBER_OF_PERSONS_KILLED string, NUMBER_OF_PEDESTRIANS_INJURED int, "
    "NUMBER_OF_PEDESTRIANS_KILLED int, CONTRIBUTING_FACTOR_VEHICLE_1 string, "
    "CONTRIBUTING_FACTOR_VEHICLE_2 string, VEHICLE_TYPE_CODE_1 string, VEHICLE_TYPE_CODE_2 string"
)

# One line per person involved in a collision.
PERSON_RECORDS = _struct(
    "UNIQUE_ID bigint, COLLISION_ID bigint, CRASH_DATE string, CRASH_TIME string, PERSON_ID string, "
    "PERSON_TYPE string, PERSON_INJURY string, PERSON_AGE double, EJECTION string, "
    "EMOTIONAL_STATUS string, BODILY_INJURY string, POSITION_IN_VEHICLE string, "
    "SAFETY_EQUIPMENT string, COMPLAINT string, PERSON_SEX string"
)

# Change messages about collisions, in arrival order.
CRASH_FEED = _struct(
    "message_id bigint, collision_id bigint, op string, received_at timestamp, crash_ts timestamp, "
    "latitude double, longitude double, persons_injured int, persons_killed int, "
    "factor_1 string, factor_2 string, source string"
)

BOROUGH_ZONES = _struct(
    "boro_code int, boro_name string, shape_area double, shape_leng double, epsg int, geometry string"
)

DISTRICT_ZONES = _struct(
    "district_id int, district_name string, boro_code int, epsg int, geometry string"
)

# Typed crash lines after parsing (the output of crash_scan).
CRASH_SCAN = _struct(
    "COLLISION_ID bigint, CRASH_DATE date, CRASH_TIME string, BOROUGH string, ZIP_CODE string, "
    "LATITUDE double, LONGITUDE double, LOCATION string, ON_STREET_NAME string, "
    "CROSS_STREET_NAME string, OFF_STREET_NAME string, NUMBER_OF_PERSONS_INJURED int, "
    "NUMBER_OF_PERSONS_KILLED int, NUMBER_OF_PEDESTRIANS_INJURED int, "
    "NUMBER_OF_PEDESTRIANS_KILLED int, CONTRIBUTING_FACTOR_VEHICLE_1 string, "
    "CONTRIBUTING_FACTOR_VEHICLE_2 string, VEHICLE_TYPE_CODE_1 string, VEHICLE_TYPE_CODE_2 string"
)

LOCATION_DATA = _struct(
    "COLLISION_ID bigint, CRASH_DATE date, CRASH_TIME string, LATITUDE double, LONGITUDE double, "
    "NUMBER_OF_PERSONS_INJURED int, NUMBER_OF_PERSONS_KILLED int, "
    "CONTRIBUTING_FACTOR_VEHICLE_1 string, CONTRIBUTING_FACTOR_VEHICLE_2 string, "
    "ACCIDENT_SEVERITY string, BOROUGH string"
)

PERSON_DETAIL = _struct(
    "UNIQUE_ID bigint, COLLISION_ID bigint, PERSON_AGE int, PERSON_TYPE string, PERSON_SEX string, "
    "BODILY_INJURY string, EJECTION string, PERSON_INJURY string, EMOTIONAL_STATUS string"
)

MERGED_DATA = T.StructType(
    LOCATION_DATA.fields + [f for f in PERSON_DETAIL.fields if f.name != "COLLISION_ID"]
)

# The eight category columns that get a code, in the order the model table lists them.
ENCODED_COLUMNS = [
    "ACCIDENT_SEVERITY",
    "CONTRIBUTING_FACTOR_VEHICLE_1",
    "CONTRIBUTING_FACTOR_VEHICLE_2",
    "BOROUGH",
    "PERSON_TYPE",
    "PERSON_SEX",
    "BODILY_INJURY",
    "EJECTION",
]

CALENDAR_COLUMNS = ["YEAR", "MONTH", "DAY_OF_WEEK", "IS_WEEKEND", "SEASON"]

LOCATION_MODEL_DATA = T.StructType(
    MERGED_DATA.fields
    + [T.StructField(f"{c}_ENCODED", T.IntegerType()) for c in ENCODED_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
)

# The ten model features, in model order: seven codes, then age, weekend flag and season.
FEATURE_COLUMNS = [
    "CONTRIBUTING_FACTOR_VEHICLE_1_ENCODED",
    "CONTRIBUTING_FACTOR_VEHICLE_2_ENCODED",
    "BOROUGH_ENCODED",
    "PERSON_TYPE_ENCODED",
    "PERSON_SEX_ENCODED",
    "BODILY_INJURY_ENCODED",
    "EJECTION_ENCODED",
    "PERSON_AGE",
    "IS_WEEKEND",
    "SEASON",
]
LABEL_COLUMN = "ACCIDENT_SEVERITY_ENCODED"
