"""Raw CSV deliveries, written here by hand, load with declared types."""

import datetime as dt

import pytest

from crashlens.sources import deliveries, schemas


def test_headers_quotes_and_missing_texts(spark, fresh_dir):
    names = [name.replace("_", " ") for name in reversed(schemas.CRASH_RECORDS.names)]
    # Made-up reports: one awkward in every field that can be, one empty but for its key.
    first = {
        "COLLISION ID": "7", "CRASH DATE": "02/03/2021", "CRASH TIME": "4:05", "BOROUGH": '"NA"', "ZIP CODE": '""',
        "LATITUDE": "40.70000000000001", "LONGITUDE": "-73.9", "LOCATION": '"(40.7, -73.9)"',
        "ON STREET NAME": "  Ñandú \\ ", "CROSS STREET NAME": '"a ""b"", c\\"', "OFF STREET NAME": '"two\nlines"',
        "NUMBER OF PERSONS INJURED": "2.0", "NUMBER OF PERSONS KILLED": "null", "NUMBER OF PEDESTRIANS INJURED": "1",
        "VEHICLE TYPE CODE 1": "none", "VEHICLE TYPE CODE 2": "None",
    }
    lines = [names, [first.get(name, "") for name in names], ["8" if name == "COLLISION ID" else "" for name in names]]
    with open(f"{fresh_dir}/crashes.csv", "w", encoding="utf-8") as file:
        file.writelines(",".join(line) + "\n" for line in lines)
    rows = deliveries.load_crashes(spark, f"{fresh_dir}/crashes.csv", f"{fresh_dir}/table").orderBy("COLLISION_ID")
    found, empty = [row.asDict() for row in rows.collect()]
    expected = dict.fromkeys(schemas.CRASH_RECORDS.names) | {
        "COLLISION_ID": 7, "CRASH_DATE": dt.date(2021, 2, 3), "CRASH_TIME": "04:05:00", "LATITUDE": 40.70000000000001,
        "LONGITUDE": -73.9, "LOCATION": "(40.7, -73.9)", "ON_STREET_NAME": "  Ñandú \\ ",
        "CROSS_STREET_NAME": 'a "b", c\\', "OFF_STREET_NAME": "two\nlines", "NUMBER_OF_PERSONS_INJURED": 2,
        "NUMBER_OF_PEDESTRIANS_INJURED": 1, "VEHICLE_TYPE_CODE_1": "none",
    }
    assert found == expected
    assert empty == dict.fromkeys(schemas.CRASH_RECORDS.names) | {"COLLISION_ID": 8}


def test_missing_delivery_or_column_is_an_error(spark, fresh_dir):
    with pytest.raises(FileNotFoundError):
        deliveries.load_persons(spark, f"{fresh_dir}/none.csv", f"{fresh_dir}/table")
    with open(f"{fresh_dir}/persons.csv", "w", encoding="utf-8") as file:
        file.write("UNIQUE_ID,COLLISION_ID\n1,2\n")
    with pytest.raises(ValueError, match="PERSON_AGE"):
        deliveries.load_persons(spark, f"{fresh_dir}/persons.csv", f"{fresh_dir}/table")
