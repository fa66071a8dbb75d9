"""Generate a full set of small, synthetic input tables with deliberately malformed data.

Keys have low cardinality, so reruns, ties and duplicates are common. Nullable fields are often null
at every nesting level. Numbers are multiples of a power of two, so sums are exact in any order.
"""

import json
import math
import random
from datetime import timedelta

from gloomcast.schemas import AUDIO_FEATURES, MEASURES, WEATHER_MEASURES
from gloomcast.sources.payloads import ARCHIVE_LISTS
from tests.building import (
    SPECIAL_CHARS_TEXT,
    FETCHED_AT,
    day,
    site,
    slot,
    write_input_tables,
)

REGIONS = ["north", "North", "a/b=c %", "🌧", "ｚ"]
SITES = [
    site(
        city,
        REGIONS[n % 5],
        ["XA", "xa", "XB"][n % 3],
        lat=n * 9.5 - 60,
        lon=n * 27.5 - 170,
    )
    for n, city in enumerate(
        [
            "Alby",
            "alby",
            "Alby ",
            "Other",
            "Port_2",
            "",
            SPECIAL_CHARS_TEXT,
            "🌧",
            "ｚ",
            *"VWXY",
        ]
    )
]
TEXTS = ["a", "A", "b", "", "1:2", SPECIAL_CHARS_TEXT]
INTEGER_FEATURES = ("key", "mode", "duration_ms", "time_signature")


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir) -> str:
        return write_input_tables(
            output_dir,
            sites=SITES,
            country_names=[dict(country="XA", country_name="nö")],
            chart_catalogs=[
                dict(week_start=day(n), payload=self.payload(self.catalogue()))
                for n in (1, 4, 20)
            ],
            song_features=[
                dict(feature_id=n, **self.damage(self.song() | self.features()))
                for n in range(60)
            ],
            chart_responses=self.landings("response_id", 50, self.chart_response),
            playlist_pages=self.landings("response_id", 50, self.playlist_page),
            feature_batches=self.landings("response_id", 50, self.feature_batch),
            weather_responses=self.landings("response_id", 400, self.weather_response),
            bulk_responses=self.landings("response_id", 40, self.bulk_response),
            chart_snapshots=self.landings("snapshot_id", 70, self.chart_snapshot),
            weather_snapshots=self.landings("snapshot_id", 70, self.weather_snapshot),
            mood_history=[
                self.city_day(place, n)
                for place in SITES
                for n in [*range(-70, -52), 1]
                if self.random.random() < 0.8
            ],
        )

    def several(self, factory, max_count: int = 5) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def number(self) -> float:
        return self.random.randint(-2, 18) / 16

    def damage(self, value, rate: float = 0.08):
        """Recursively set random fields and list elements to null, and drop random fields."""
        if isinstance(value, dict):
            fields = {
                name: self.damage([field], rate)[0] for name, field in value.items()
            }
            return {
                name: field
                for name, field in fields.items()
                if self.random.random() > rate / 2
            }
        if isinstance(value, list):
            return [
                self.damage(x, rate) if self.random.random() > rate else None
                for x in value
            ]
        return value

    def payload(self, body: dict, rate: float = 0.04) -> str | None:
        text = json.dumps(self.damage(body, rate), indent=self.pick([None, 1]))
        invalid_payloads = [
            None,
            "",
            " ",
            text[:-1],
            text + " x",
            "<html/>",
            "[]",
            '{"error": {"code": 6}}',
        ]
        return text if self.random.random() < 0.85 else self.pick(invalid_payloads)

    def landings(self, id_column: str, count: int, factory) -> list[dict]:
        rows = [
            {
                id_column: n,
                "fetch_date": day(self.pick([1, 2, 4])),
                "fetched_at": FETCHED_AT
                + timedelta(minutes=self.random.randint(0, 6000)),
                **factory(),
            }
            for n in range(count)
        ]
        rows += self.random.choices(rows, k=count // 4)
        self.random.shuffle(rows)
        return rows

    def region(self) -> dict:
        return dict(
            region=self.pick([*REGIONS, "global"]), page=self.pick([0, 0, 0, 0, 1])
        )

    def song(self) -> dict:
        return dict(name=self.pick(TEXTS), artist=self.pick(TEXTS))

    def features(self) -> dict:
        return {
            name: (
                self.random.randint(0, 9) if name in INTEGER_FEATURES else self.number()
            )
            for name in AUDIO_FEATURES
        }

    def catalogue(self) -> dict:
        return {
            key: self.several(lambda: [*self.song().values()]) for key in ("us", "xa")
        }

    def chart_response(self) -> dict:
        def make_track():
            listeners = self.pick(["12", "007", "1,204", "n/a"])
            return self.song() | dict(
                artist={"name": self.pick(TEXTS)}, listeners=listeners
            )

        payload = self.payload({"tracks": {"track": self.several(make_track)}})
        return self.region() | dict(
            country_name=self.pick(["nö", "global"]), payload=payload
        )

    def playlist_page(self) -> dict:
        def make_item():
            artists = self.several(self.song, 2)
            return {
                "track": dict(
                    id=self.pick(TEXTS), name=self.pick(TEXTS), artists=artists
                )
            }

        body = {
            "items": self.several(make_item),
            "next": self.pick([None, None, None, "more"]),
        }
        return self.region() | dict(payload=self.payload(body))

    def feature_batch(self) -> dict:
        audio_features = self.several(
            lambda: dict(id=self.pick(TEXTS), **self.features())
        )
        return self.region() | dict(
            payload=self.payload({"audio_features": audio_features})
        )

    def weather_response(self) -> dict:
        def make_reading():
            rain = dict.fromkeys(["1h", "3h"], abs(self.number()))
            hour = self.random.randint(-1, 8) * 12
            code = self.pick([500, 800, 801])
            return slot(hour, self.number(), code, rain=self.pick([None, rain]))

        bodies = {
            "forecast": {"list": self.several(make_reading, 8)},
            "current": make_reading(),
            "archive": {
                "daily": {name: self.several(self.number, 4) for name in ARCHIVE_LISTS}
            },
            "unknown": {},
        }
        endpoint = self.pick(["forecast", *bodies])
        city = self.pick([*SITES, site("Nowhere")])["city"]
        return dict(
            endpoint=endpoint, city=city, payload=self.payload(bodies[endpoint], 0.01)
        )

    def bulk_response(self) -> dict:
        def make_item():
            doc_id = f"{self.pick(SITES)['city']}_{self.pick([day(1), day(-60), day(2), 'x'])}"
            error = self.pick([None, {"type": "busy"}])
            return {"index": dict(_id=doc_id, status=400, error=error)}

        return dict(payload=self.payload({"items": self.several(make_item)}, 0.1))

    def chart_snapshot(self) -> dict:
        def make_track():
            artists = self.several(lambda: self.pick(TEXTS[:3]), 2)
            metadata = dict(
                track_id="id",
                name=self.pick(TEXTS),
                artists=artists,
                lastfm_listeners=3,
            )
            return metadata | self.features()

        tracks = self.pick(
            [self.several(make_track, 8)] * 3 + [[dict(name="a", artists=["a"])]]
        )
        content = self.damage(
            dict(country=self.pick(["XA", "XB"]), city="Alby", tracks=tracks)
        )
        return self.region() | dict(source=self.pick(["lastfm", "spotify"]), **content)

    def weather_snapshot(self) -> dict:
        def make_daily_forecast():
            measures = {name: self.number() * 64 for name in WEATHER_MEASURES}
            date = day(self.pick([1, 2, 4]))
            return dict(date=date, is_rainy=self.pick([True, False]), **measures)

        return self.pick(SITES) | self.damage(
            dict(forecast_daily=self.several(make_daily_forecast, 7))
        )

    def city_day(self, place: dict, on: int) -> dict:
        measures = {
            name: self.pick([self.number() + 0.5] * 15 + [math.nan])
            for name in MEASURES
        }
        labels = dict(
            is_rainy=self.pick([True, False]),
            mood_category=self.pick([*TEXTS, "Other"]),
        )
        fixed_fields = dict(
            date=day(on), computation_date=day(on), track_count=3, source="lastfm"
        )
        return place | fixed_fields | self.damage(measures | labels)
