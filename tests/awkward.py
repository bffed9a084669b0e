"""Small test datasets of weather stations. All text, files and API responses are synthetic, even the malformed ones."""

import csv
import io
import json
import math
import random
from datetime import datetime, time, timedelta

from isopleth.schema import (
    DAILY_SCHEMA,
    API_DAY_SCHEMA,
    HOURLY_SCHEMA,
    TABLE_SCHEMAS,
    get_measure_columns,
)
from tests.support import day

# Values at and near the thresholds that jobs check, plus rounding midpoints.
BOUNDARY_VALUES = {
    "temp": [
        -3.25,
        -0.04,
        0.0,
        26.0,
        27.35,
        29.0,
        31.9,
        32.0,
        35.0,
        35.1,
        36.0,
        36.5,
        37.0,
    ],
    "tempmax": [20.0, 35.0, 35.1, 36.0, 36.0, 37.5, 38.0, 39.0, 39.0, 41.0],
    "humidity": [0.0, 39.9, 40.0, 55.0, 60.0, 80.0, 100.0],
    "cloudcover": [0.0, 35.0, 60.0, 79.95, 80.0],
    "windspeed": [0.0, 10.0, 24.9, 25.0, 40.0],
    "winddir": [-348.75, -11.25, -0.0, 11.24, 11.25, 180.0, 348.75, 360.0, 731.25],
    "uvindex": [0.0, 3.0, 6.0, 8.0, 11.0],
    "precipprob": [-5.0, 0.5, 39.5, 40.0, 70.0, 120.0],
    "moonphase": [0.0, 0.1, 0.15, 0.2, 0.3, 0.45, 0.55, 0.6, 0.7, 0.8, 0.85, 0.9],
}
CONDITIONS = [
    "Clear",
    "CLEAR",
    "Clear ",
    "Rain, Overcast",
    "Partially-cloudy",
    "Partially cloudy",
    "Brume légère",
    "",
]
SKY_DESCRIPTIONS = [
    "Mostly Sunny",
    "partly cloudy",
    "Thunderstorm with HAIL",
    "fair",
    "drizzle, rain",
    "Sun and cloud",
    "fog",
    "",
]
WIND_STRINGS = [
    "12,5 km/h NE",
    "SE, 9.5 km/h",
    "1.2.3 w",
    "NNE then s",
    "-4.km/h",
    ". 7 nw",
    "calm",
    "5,5,5 News",
    "é.5E",
    "",
]
DATE_STRINGS = ["2024-02-29", "2023-02-29", "3/7/2024"]
TIMESTAMP_STRINGS = [
    *DATE_STRINGS,
    "03/07/2024 9:05",
    "2024-03-07T23:59:59",
    "2024-03-07 24:00",
    "soon",
    "",
]
JSON_VALUES = [1, -2.5, 1e-7, "3.5", "n/a", True, [1]]
NUMBER_STRINGS = [
    "1.5",
    " -2.25 ",
    "+3",
    ".5",
    "7.",
    "1e2",
    "NaN",
    "Infinity",
    "1e999",
    "N/A",
    "--",
    "12f",
    "",
]


def make_seasonal_days(
    station_id: int, n_days: int, level: float, start: int = 0
) -> list[dict]:
    """Generate complete daily rows with a seasonal, autocorrelated temperature that a model can learn."""
    rng = random.Random(station_id)
    rows = []
    anomaly = 0.0
    for offset in range(start, start + n_days):
        anomaly = 0.85 * anomaly + rng.gauss(0, 0.6)
        temp = round(level + 3 * math.sin(2 * math.pi * offset / 365) + anomaly, 1)
        row = {
            name: round(rng.uniform(0, 10 + index), 1)
            for index, name in enumerate(get_measure_columns(DAILY_SCHEMA))
        }
        row |= {
            "station_id": station_id,
            "datetime": day(offset),
            "temp": temp,
            "humidity": 60 + row["humidity"],
        }
        row |= {
            "tempmax": temp + rng.uniform(2, 5),
            "tempmin": temp - rng.uniform(2, 4),
        }
        row |= {
            "sunrise": datetime.combine(day(offset), time(6, offset % 50)),
            "conditions": rng.choice(CONDITIONS),
        }
        row |= {
            "sunset": datetime.combine(day(offset), time(18)),
            "icon": rng.choice(["rain", "clear-day"]),
        }
        rows.append(row)
    return rows


def make_training_dataset() -> dict[str, list[dict]]:
    """Generate archives suitable for model training, plus daily updates that extend some of them.

    Stations 1 to 4 have over a year of data in different climates; 1 has corrections, gaps, nulls and undated rows.
    Station 5 has an all-null measure, 6 has 60 days, 7 has 12, 8 is missing a recent temp, and 9 has no data.
    """
    series = {
        station_id: make_seasonal_days(station_id, 460, level)
        for station_id, level in {1: 28, 2: 21, 3: 12, 4: -2}.items()
    }
    archived = {station_id: rows[:420] for station_id, rows in series.items()}
    null_overrides = dict.fromkeys(range(90, 130), {"humidity": None}) | dict.fromkeys(
        (150, 151, 360), {"temp": None}
    )
    rows_with_gaps = [
        row | null_overrides.get(offset, {})
        for offset, row in enumerate(archived[1])
        if not 200 <= offset < 210
    ]
    superseded = [
        rows_with_gaps[40] | {"temp": 99.0},
        rows_with_gaps[41],
        {"station_id": 1, "temp": 99.0},
    ]
    daily = [*superseded, *rows_with_gaps, *archived[2], *archived[3], *archived[4]]
    daily += [row | {"dew": None} for row in make_seasonal_days(5, 400, 25)]
    daily += make_seasonal_days(6, 60, 25) + make_seasonal_days(7, 12, 25)
    daily += [
        row | {"temp": None} if row["datetime"] == day(22) else row
        for row in make_seasonal_days(8, 30, 25)
    ]
    return {
        "stations": [{"station_id": station_id} for station_id in range(1, 10)],
        "obs_daily": daily,
        "obs_hourly": [
            {"temp": 99.0},
            *_make_hourly_readings(
                [*rows_with_gaps, *archived[2], *archived[3], *archived[4]]
            ),
        ],
        "daily_updates": series[1][410:]
        + series[2][415:]
        + series[3][420:440]
        + make_seasonal_days(6, 100, 25)[60:],
        "retrain_log": [
            {"station_id": 1, "status": "success", "finished_at": datetime(2025, 6, 1)},
            {"station_id": 2, "status": "success", "finished_at": datetime(2025, 4, 1)},
            {"station_id": 3, "status": "failed", "finished_at": datetime(2025, 6, 1)},
        ],
    }


def _make_hourly_readings(daily_rows: list[dict]) -> list[dict]:
    """Generate four readings per day, centred on that day's mean temperature."""
    rng, readings = random.Random(0), []
    for row in daily_rows:
        for hour, temp_offset in {0: -2, 6: -3, 12: 4, 18: 1}.items():
            reading = {
                name: round(rng.uniform(40, 90), 1)
                for name in get_measure_columns(HOURLY_SCHEMA)
            }
            reading |= {
                "station_id": row["station_id"],
                "datetime": datetime.combine(row["datetime"], time(hour)),
            }
            readings.append(
                reading
                | {"temp": None if row["temp"] is None else row["temp"] + temp_offset}
            )
    return readings


class _RandomDataGenerator(random.Random):
    def maybe(self, value: object, null_rate: float = 0.12) -> object:
        return None if self.random() < null_rate else value

    def pick(self, values: list, null_rate: float = 0.12) -> object:
        return self.maybe(self.choice(values), null_rate)

    def moment(self, n_days: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(
            days=self.randrange(n_days), hours=self.choice([0, 5, 6, 18, 19, 23])
        )

    def observations(
        self, table_name: str, row_counts: dict[int, int], make_datetime
    ) -> list[dict]:
        rows = []
        for station_id, n_rows in row_counts.items():
            measures = get_measure_columns(TABLE_SCHEMAS[table_name])
            null_column, constant_column = self.sample(
                ["temp", "humidity", "cloudcover", "precip", "windspeed"], 2
            )
            for _ in range(n_rows):
                row = {
                    name: self.pick(
                        BOUNDARY_VALUES.get(name) or [round(self.uniform(-5, 90), 2)]
                    )
                    for name in measures
                }
                if station_id > 2:
                    row |= {null_column: None, constant_column: 36.0}
                row |= {
                    "station_id": station_id,
                    "datetime": self.maybe(
                        make_datetime(), 1 if station_id == 6 else 0.05
                    ),
                }
                row |= {
                    "conditions": self.pick(CONDITIONS),
                    "icon": self.pick(["rain", "clear-day", "Clear.Day"]),
                }
                row |= {
                    "preciptype": self.pick(
                        ["rain", " rain , snow,", ",", "Hail,Hail", ""], 0.3
                    )
                }
                row |= {
                    "sunrise": self.maybe(self.moment(1)),
                    "sunset": self.maybe(self.moment(1)),
                }
                rows += [row | {"windspeedmax": row["windspeed"]}] * self.choice(
                    [1, 1, 1, 1, 2]
                )
        self.shuffle(rows)
        return rows

    def csv_file(self, grain: str) -> str | None:
        names = self.sample(
            (DAILY_SCHEMA if grain == "days" else HOURLY_SCHEMA).names, 9
        )
        names = list(
            dict.fromkeys(
                [
                    *names,
                    "datetime",
                    "temp",
                    *self.sample(["wind", "wind_speed", "cloud", "x"], 2),
                ]
            )
        )
        self.shuffle(names)

        def make_field(name: str) -> str:
            if name in ("datetime", "sunrise", "sunset"):
                return self.choice(TIMESTAMP_STRINGS)
            is_text = (
                name in DAILY_SCHEMA.names
                and DAILY_SCHEMA[name].dataType.typeName() == "string"
            )
            return self.choice(
                ['say "hi", then', " padded ", "back\\slash", ""]
                if is_text
                else NUMBER_STRINGS
            )

        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.choice(["\n", "\r\n"]))
        writer.writerow([self.choice([name, f" {name.upper()} "]) for name in names])
        for _ in range(self.randrange(8)):
            fields = [*map(make_field, names), "surplus"]
            writer.writerow(
                fields[
                    : self.choice(
                        [0, 3, len(names), len(names), len(names), len(fields)]
                    )
                ]
            )
        return self.pick([buffer.getvalue()] * 6 + [""], 0.1)

    def answer(self) -> str | None:
        def make_day_record() -> dict:
            fields = {
                name: self.pick(JSON_VALUES)
                for name in get_measure_columns(API_DAY_SCHEMA)
            }
            fields |= {
                "datetime": self.pick(TIMESTAMP_STRINGS + ["2024-05-05"] * 6),
                "conditions": self.pick(['a "b"\né', ""]),
            }
            fields |= {
                "sunrise": self.pick(["06:01:02", "6:01:02", "25:00:00"]),
                "Temp": 99,
                "unknown": {"a": 1},
            }
            return dict(self.sample(sorted(fields.items()), 20))

        valid_body = json.dumps(
            {"days": [make_day_record() for _ in range(self.randrange(4))]},
            indent=self.choice([None, 2]),
        )
        malformed_bodies = [
            valid_body[:-1],
            valid_body + " x",
            f"[{valid_body}]",
            "{}",
            '{"days": 3}',
            "Too many calls",
        ]
        return self.pick([valid_body] * 8 + malformed_bodies, 0.05)

    def forecasts(self) -> list[dict]:
        rows = []
        for _ in range(70):
            station_id = self.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7])
            base_row = {
                "station_id": station_id,
                "issued_on": day(self.randrange(-3, 99)),
            }
            for model in self.choice(
                [["daily"], ["hourly", "daily"], ["hourly", "daily", "daily"]]
            ):
                for horizon in self.sample(range(7), 5):
                    row = base_row | {
                        "model": model,
                        "target_date": base_row["issued_on"] + timedelta(horizon),
                    }
                    row |= {
                        name: self.pick(BOUNDARY_VALUES["temp"])
                        for name in ("temp_avg", "temp_min", "temp_max")
                    }
                    row |= {
                        "day_label": self.pick(
                            [" THU. ", "mo", "NEXT market  DAY", "sunny", ""]
                        )
                    }
                    rows.append(
                        row
                        | {
                            "outlook": self.pick(SKY_DESCRIPTIONS),
                            "precip_chance": self.pick([0, 3, 41, 85, 100]),
                        }
                    )
        return rows

    def request(self) -> dict:
        row = {
            name: self.maybe(day(self.randrange(-20, 130)), 0.3)
            for name in ("start_date", "end_date", "on_date")
        }
        row |= {
            "station_id": self.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
            "requested_at": self.moment(9),
        }
        row |= {
            "endpoint": self.choice(
                ["history", "history", "stats", "explain", "forecast"]
            )
        }
        return row | {
            "group_by": self.pick(
                ["daily", "Daily", "monthly", "Monthly", "yearly", ""]
            )
        }

    def bulletin(self, bulletin_id: int) -> dict:
        received_at = self.moment(9)
        age = timedelta(
            seconds=self.choice(
                [-90, -30, 0, 89.999999, 90, 3569, 3570, 5370, 84570, 127800, 900000]
            )
        )
        row = {
            "bulletin_id": bulletin_id,
            "received_at": received_at,
            "updated_at": self.maybe(received_at - age),
        }
        row |= {
            "station_id": bulletin_id % 60,
            "place": self.pick([" District 1, hcmc ", "Hill", ""]),
        }
        row |= {
            name: self.pick(BOUNDARY_VALUES["temp"])
            for name in ("temperature", "feels_like")
        }
        row |= {"humidity": self.pick(BOUNDARY_VALUES["humidity"])}
        return row | {
            "conditions": self.pick(SKY_DESCRIPTIONS + CONDITIONS),
            "wind": self.pick(WIND_STRINGS),
        }

    def run(self) -> dict:
        metrics = {
            "train": {"rmse": 0.5, "mae": "0.4"},
            "test": self.choice([{"r2": -1, "mae": 1e-3}, None, 3]),
        }
        finished_at = datetime(2025, 6, 30, self.choice([0, 23])) - timedelta(
            self.choice([0, 89, 90, 91])
        )
        row = {"station_id": self.randint(1, 7), "finished_at": self.maybe(finished_at)}
        row |= {"status": self.choice(["success", "success", "Success", "failed"])}
        return row | {
            "metrics_json": self.pick(
                [json.dumps(metrics)] * 3 + [json.dumps(metrics)[:-3], "[]", "{}"]
            )
        }


def make_edge_case_dataset(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all tables, covering nulls, duplicates, corrections, ties and boundary values.

    Stations 3 and up have one all-null and one constant measure. Station 5 has a single row, 6 has only undated rows,
    7 has none, and 9 is missing from the stations table.
    """
    rng = _RandomDataGenerator(seed)
    grains = ["days", "hours"] * 15
    csv_drops = [
        {
            "drop_id": drop_id,
            "station_id": rng.randint(1, 8),
            "grain": grain,
            "fetched_at": rng.moment(9),
        }
        | {"content": rng.csv_file(grain)}
        for drop_id, grain in enumerate(grains)
    ]
    bulletins = [rng.bulletin(bulletin_id) for bulletin_id in range(120)]
    archive_counts = {1: 300, 2: 90, 3: 40, 4: 6, 5: 1, 6: 3, 9: 12}
    update_counts = {1: 70, 2: 9, 3: 20, 6: 90, 8: 45}
    return {
        "stations": [
            {"station_id": station_id, "address": rng.pick([" HCMC ", "Hill"])}
            for station_id in range(1, 9)
        ],
        "obs_hourly": rng.observations(
            "obs_hourly", archive_counts | {1: 600, 4: 0}, lambda: rng.moment(70)
        ),
        "obs_daily": rng.observations(
            "obs_daily",
            archive_counts,
            lambda: day(rng.choice([-366, 0, 0, 0]) + rng.randrange(95)),
        ),
        "daily_updates": rng.observations(
            "daily_updates", update_counts, lambda: day(rng.randrange(80, 150))
        ),
        "csv_drops": csv_drops + csv_drops[:5],
        "api_responses": [
            {
                "fetched_at": rng.moment(9),
                "http_status": rng.pick([200] * 8 + [503]),
                "body": rng.answer(),
            }
            for _ in range(60)
        ],
        "issued_forecasts": rng.forecasts(),
        "history_requests": [rng.request() for _ in range(250)],
        "bulletins": bulletins + bulletins[:9],
        "retrain_log": [rng.run() for _ in range(24)],
    }
