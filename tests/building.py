"""Builders for small test datasets. All trips, locations and remarks are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterdeck import schema
from meterdeck.operators.cleaning import clean_trips

NAN, INF = math.nan, math.inf
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
MORNING = datetime(2024, 1, 10, 8)
LARGE_ID = 2**33 + 5

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ZONES = [
    dict(zip(("locationid", *schema.ZONE_NAME_COLUMNS), values))
    for values in [
        (1, "North", "Airfield", "Airport"),
        (2, "North", "Market, Lower", "Core"),
        (3, "North", "Market, Lower", "Core"),
        (4, "South", "Market, Lower", "Outer"),
        (5, "South", ' "Old" Quay \\ ', "airport"),
        (6, "south", "Two\nLines", None),
        (7, None, "Allée", "Airport"),
        (8, "N/A", None, "N/A"),
        (9, "", "", "Outer"),
        (10, "Unknown", "Nobody goes here", "Outer"),
        (LARGE_ID, "North", "N/A", "Outer"),
    ]
]

LOOKUP_CSV = '''"LocationID","Borough","Zone","service_zone"
1,"North","Airfield","Airport"
2,"North","Market, ""Lower""","Core"
3,"North","Market, ""Lower""","Core"
8,"N/A","N/A","N/A"
'''


def trip(pickup=MORNING, seconds=600, **overrides):
    """Build a valid trip, ten minutes and two miles by default, with `overrides` applied."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "tip_amount": 0.0,
        "total_amount": 15.0,
        "file_month": pickup.date().replace(day=1),
    } | overrides


def make_resent_trip(record_id, received_at=datetime(2024, 4, 2), **overrides):
    return trip(**overrides) | {"record_id": record_id, "received_at": received_at}


def make_lookup_lines(release_date, *lines, first_id=0):
    """Build the rows of one zone lookup release: a header followed by the given lines."""
    return [
        {
            "line_id": first_id + line_no,
            "release_date": release_date,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(
            ["LocationID,Borough,Zone,service_zone", *lines], start=1
        )
    ]


def make_arrow_table(rows, dataset="trips"):
    fields = [field.split() for field in schema.DATASET_SCHEMAS[dataset].split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_df(spark, rows, dataset="trips"):
    return spark.createDataFrame(
        make_arrow_table(rows, dataset), schema.DATASET_SCHEMAS[dataset]
    )


def make_clean_trips_df(spark, rows):
    return clean_trips(make_df(spark, rows))


def write_file(path, rows, dataset="trips"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, dataset), path)
    return str(path)


def write_text(path, text):
    Path(path).write_text(text)
    return str(path)


def write_data_dir(folder, **tables):
    """Write the given datasets to `folder`. The zone lookup defaults to ZONES and the others to empty tables."""
    for name in schema.DATASET_SCHEMAS:
        write_file(
            Path(folder, f"{name}.parquet"),
            tables.get(name, ZONES if name == "zones" else []),
            name,
        )
    return str(folder)


def generate_metered_trips(n_trips, seed=1, places=(1, 2, 3, 4, 5, 6, 7, 8, 9, 99)):
    """Generate valid trips from January to March. Daytime trips are slower, and location 1 has a flat fare."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n_trips):
        pickup = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(91 * 86400))
        miles = round(rng.uniform(0.3, 12), 2)
        seconds = int(
            120
            + miles * (300 if 8 <= pickup.hour < 20 else 150) * rng.uniform(0.8, 1.2)
        )
        origin = rng.choice(places)
        fare = (
            40.0
            if origin == 1
            else round(3 + 2.5 * miles + 0.5 * seconds / 60 + rng.gauss(0, 0.3), 2)
        )
        route = {"pulocationid": origin, "dolocationid": rng.choice(places)}
        passengers = rng.randint(1, 6)
        rows.append(
            trip(
                pickup,
                seconds,
                trip_distance=miles,
                fare_amount=fare,
                passenger_count=passengers,
                **route,
            )
        )
    return rows


def generate_edge_case_tables(seed=7):
    """Generate datasets with ties, nulls, NaN, infinities, 64-bit ids, and one trip making up a third of all trips."""
    rng = random.Random(seed)
    # Cover two month boundaries and the daylight saving gap in the tests' time zone.
    boundary_times = [
        datetime(2024, 1, 31, 22),
        datetime(2024, 2, 29, 22, 30),
        datetime(2024, 3, 10, 1),
    ]
    edge_values = {
        "vendorid": [None, 2],
        "passenger_count": [None, 0, 6, 7],
        "trip_distance": [None, NAN, INF, 0.0, -1.0, 100.0, 99.0],
        "ratecodeid": [None, 2],
        "store_and_fwd_flag": [None, "", " n"],
        "pulocationid": [None, -1, LARGE_ID],
        "dolocationid": [None, -2, LARGE_ID],
        "payment_type": [None, 2],
        "fare_amount": [None, NAN, -INF, 0.0, 500.0, 499.99, 12.0001],
        "tip_amount": [None, NAN, INF, -0.01, 2.5],
        "total_amount": [None, NAN, 0.0],
        "tpep_pickup_datetime": [None],
        "tpep_dropoff_datetime": [None, datetime(2024, 1, 1)],
        "file_month": [JANUARY, MARCH],
    }
    trips = generate_metered_trips(400, seed)
    for _ in range(500):
        offset = timedelta(
            minutes=5 * rng.randrange(48),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        row = trip(
            rng.choice(boundary_times) + offset,
            seconds=300 * rng.randint(1, 12),
            pulocationid=rng.randint(1, 9),
            dolocationid=rng.randint(1, 3),
            fare_amount=rng.choice([10.05, 10.1, 12.0, 12.0, 12.0, 90.0]),
        )
        for column in rng.sample(list(edge_values), rng.choice([0, 0, 1, 2])):
            row[column] = rng.choice(edge_values[column])
        trips.append(row)

    reversals = [
        row | {"fare_amount": -row["fare_amount"], "total_amount": -15.0}
        for row in trips[:40]
    ]
    trips += (
        reversals
        + reversals[:5]
        + trips[30:50]
        + [row | {"file_month": MARCH} for row in trips[45:60]]
    )
    trips += [
        trip(datetime(2009, 1, 1), file_month=JANUARY),
        trip(datetime(2024, 4, 3), fare_amount=0.0),
    ]
    trips += [trip(datetime(2024, 2, 5, 9, 30))] * (len(trips) // 2)

    resent = [
        row
        | {
            "record_id": record_id,
            "received_at": datetime(2024, 4, rng.randint(1, 2)),
            "fare_amount": rng.choice([None, 0.0, 20.0, 30.0]),
            "vendorid": rng.choice([row["vendorid"]] * 4 + [3]),
            "file_month": rng.choice([row["file_month"], FEBRUARY]),
            "remark": rng.choice([None, "", "two\nlines"]),
        }
        for record_id, row in enumerate(rng.choices(trips[380:520] + trips[-1:], k=200))
    ]
    requests = [
        {
            "request_id": 3 * index,
            "pickup_at": row["tpep_pickup_datetime"],
            "trip_duration_mins": rng.choice([10.0, 25.5, 25.5, -3.0, NAN, None]),
        }
        | row
        for index, row in enumerate(trips[400:700])
    ]
    lines = make_lookup_lines(
        FEBRUARY,
        '1,"North","Airfield","Airport"',
        "2,East,Mill,",
        "",
        '11,"A","B ""C""","D"',
        'x,"A","B","C"',
    ) + make_lookup_lines(
        MARCH,
        '2,"East","",Core',
        '"12",,,',
        '3,"North","Mark',
        "4,a,b,c,d",
        first_id=100,
    )
    rng.shuffle(trips)
    return {
        "trips": trips,
        "resent_trips": resent + resent[:20],
        "fare_requests": requests,
        "zone_lookup_lines": lines,
    }
