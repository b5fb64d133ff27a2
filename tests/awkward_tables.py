"""Generate small tables of edge cases that still conform to the table schemas.

Keys are skewed, with one hot key holding a third of the rows. Timestamps tie and fall on window boundaries,
rows arrive hours late, and many values are null, empty, extreme or malformed. All data, including the corrupted
messages, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
import struct
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources.tables import SCHEMAS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
TEXTS = [
    "tea",
    "Tea",
    " tea ",
    "",
    "a,b",
    'say "hi"',
    "straße",
    "50%_off",
    "\\N",
    "x\\n",
    "two\r\nlines",
    "😀",
    "\uffee",
    "#1",
    None,
]


def write_table(data_dir: Path, name: str, rows: list[tuple | dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


class EdgeCaseTables:
    """Seeded test data generator. Each table has a method of the same name that produces its rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, data_dir: Path) -> str:
        for name in SCHEMAS:
            rows = list(getattr(self, name)())
            self.random.shuffle(rows)
            write_table(data_dir, name, rows)
        return str(data_dir)

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.04 else value

    def key(self, upper_bound: int) -> int:
        return (
            1
            if self.random.random() < 1 / 3
            else self.random.randrange(-1, upper_bound)
        )

    def arrivals(self, count: int, *steps_ms: int):
        """Yield (sequence number, arrival time, event time) tuples.

        Sequence numbers increase with gaps. Some events are late, with an event time well before their arrival time.
        """
        seq = 2**40
        arrival_time = datetime(2024, 3, 7, 22, 59, 55)
        for _ in range(count):
            seq = seq + self.pick(1, 2, 1000)
            arrival_time = arrival_time + timedelta(milliseconds=self.pick(*steps_ms))
            delay_ms = (
                self.pick(1, 100, 2000, 3000, *steps_ms, 8 * max(steps_ms))
                if self.random.random() < 0.15
                else 0
            )
            yield seq, arrival_time, arrival_time - timedelta(milliseconds=delay_ms)

    def card_transactions(self):
        for seq, arrival_time, event_time in self.arrivals(
            500, 0, 0, 0, 1, 3, 4, 9996, 10_000, 60_000, 600_000
        ):
            amount = self.pick(
                0.5, 0.5, 1.0, 500.0, 500.01, 900.0, -3.25, 0.0, -0.0, 0.125, 12.5, 40.0
            )
            yield seq, self.maybe(self.key(6)), self.maybe(event_time), self.maybe(
                amount
            ), arrival_time

    def account_changes(self):
        for seq, _, event_time in self.arrivals(200, 0, 0, 60_000, 600_000):
            address = (
                self.maybe(7),
                self.pick(*TEXTS),
                self.pick(*TEXTS),
                None,
                self.pick(" +12 ", "-0", "1.5", "\t3", "2147483648", "٣", None),
            )
            limit = self.maybe(
                Decimal(
                    self.pick("0.06", "-0.06", "-251.50", "5000.00", "9999999999.99")
                )
            )
            tags = self.pick(None, [], [None], ["a", None, "a", "x\ny"])
            prefs = self.pick(None, "", ";;", "a=1;b;a=2=3", "=x;A=;a")
            values = (
                self.pick("gold", "Gold", "business", "basic", "", None),
                limit,
                self.maybe(address),
                tags,
                prefs,
            )
            is_upsert = self.random.random() < 0.75
            yield seq, self.key(25), is_upsert, event_time, *(
                values if is_upsert else [None] * 5
            )

    def shop_orders(self):
        for seq, _, event_time in self.arrivals(
            500, 0, 0, 1, 499, 500, 9999, 10_000, 600_000
        ):
            product = "tea" if self.random.random() < 0.3 else self.pick(*TEXTS)
            amount = (
                self.pick(INT_MAX, INT_MIN)
                if self.random.random() < 0.02
                else self.pick(0, 1, 2, 3, 15, -1, -14, None)
            )
            currency = self.pick("EUR", "EUR", "eur", "USD", "", "a/b", "007", None)
            yield seq, self.pick("web", "web", "store", "store", "Web"), self.maybe(
                self.key(12)
            ), product, amount, currency, self.maybe(event_time)

    def rates_history(self):
        for seq, _, event_time in self.arrivals(80, 0, 0, 600_000, 1_200_000):
            yield seq, self.pick("EUR", "EUR", "USD", ""), self.pick(
                1, 114, INT_MAX, None
            ), event_time

    def site_events(self):
        event_patterns = [
            "view cart buy",
            "view cart cart cart",
            "error " * 2,
            "error " * 5,
            "view " * 11,
            "view cart " * 4,
            "ping",
            "buy",
            "View",
        ]
        pending_events: dict[int, list[str]] = {}
        for seq, _, event_time in self.arrivals(
            900, *[0, 0, 1, 10_000, 20_000, 60_000] * 6, 300_000, 600_000
        ):
            visitor_id = self.key(4)
            pending_events[visitor_id] = (
                pending_events.get(visitor_id) or self.pick(*event_patterns).split()
            )
            price = self.maybe(
                self.pick(0.005, 10.0, 25.0, 49.995, 50.0, 80.0, 120.0, -30.0)
            )
            yield seq, self.maybe(visitor_id), self.maybe(
                pending_events[visitor_id].pop(0)
            ), price, self.maybe(self.pick(-1, 0, 2, INT_MAX)), self.maybe(event_time)

    def car_readings(self):
        counters: dict[int, int] = {}
        for seq, _, event_time in self.arrivals(600, 0, 0, 500, 1000):
            car_id = self.key(4)
            counters[car_id] = counters.get(car_id, 0) + self.pick(
                1, 1, 1, 1, 1, 0, 2, -1
            )
            yield seq, car_id, counters[car_id], self.maybe(
                self.pick(40, 49, 50, 50, 60, 90)
            ), self.maybe(12.5 * counters[car_id]), self.maybe(event_time)

    def topic_records(self):
        topics = (
            ["app_log"] * 3
            + ["net_events"] * 3
            + ["word_freq", "chat", "grades", "salaries", "user_avro"]
        )
        for offset, (seq, arrival_time, event_time) in enumerate(
            self.arrivals(1500, *[0, 0, 1, 999, 1000] * 8, 600_000)
        ):
            topic = "price_rules" if offset % 20 == 0 else self.pick(*topics)
            key = self.pick(
                b"one",
                b"two",
                b"",
                b"\xff",
                None,
                b'{"host": "h"}',
                b'{"host": 5}',
                b'{"host": "h"}}',
            )
            payload = getattr(self, f"_{topic}")(event_time)
            payload = payload.encode() if isinstance(payload, str) else payload
            fuzzed_payload = self.pick(
                *[payload] * 20,
                None,
                b"",
                payload[:-1],
                payload + b"\xc3",
                payload + b"\n",
                payload * 2,
            )
            yield seq, topic, self.key(3), 100 + offset, self.pick(
                arrival_time, arrival_time, event_time
            ), key, fuzzed_payload

    def _app_log(self, event_time):
        timestamp = (
            event_time.isoformat(timespec=self.pick("seconds", "milliseconds")) + "Z"
        )
        fields = {
            "timestamp": self.pick(
                *[timestamp] * 12,
                timestamp[:-1],
                timestamp + "\n",
                "2024-02-30T00:00:00Z",
                "2024-03-08T24:00:00Z",
                5,
                None,
            ),
            self.pick(*["user"] * 9, "User"): self.pick(
                "ann", "ann", "", "é\n", 7, None, {"a": 1}
            ),
            "event": self.pick(
                *[
                    {
                        "type": "INFO",
                        "message": self.pick(
                            "it is is is ok", "it was is was ok", True, *TEXTS
                        ),
                    }
                ]
                * 9,
                [],
                None,
            ),
            "extra": [1e300, 10**50, {"user": "other"}],
        }
        text = json.dumps(fields, ensure_ascii=self.pick(True, False))
        return self.pick(
            *[text] * 20,
            f"[{text}]",
            f" {text}\t",
            text + "]",
            text + ",1",
            text.replace('"', "'"),
            "null",
        )

    def _net_events(self, _):
        return struct.pack(
            "<Ii",
            self.pick(0x0A000001, 0x0A000001, 0xFFFEFD80, 0),
            self.pick(0, 1, 2, 3, 4, 5, 6, 6, 7, -1),
        )

    def _word_freq(self, _):
        return ",".join(
            map(
                str,
                [
                    self.pick("a", "a", "A", "é\n", "", "a,"),
                    self.pick(1, -4, "007", INT_MAX, 2**31, "+1", " 1"),
                    self.pick(5, 5, -1, 2**63),
                ],
            )
        )

    def _chat(self, _):
        return self.pick(
            "Hi hi\thi\x0bHi!",
            " \r\n",
            "no\u00a0break\u2003here\x1c",
            "e\u0301 \u00e9\f",
        )

    def _grades(self, _):
        return f"{self.pick('ann', 'ann', 'Ann', '')},{self.pick(1, 2, '000000003', '1000000000', -1, '')}"

    _salaries = _grades

    def _user_avro(self, _):
        encoded_fields = [
            self.pick(
                b"\x00",
                b"\x06ann",
                b"\x06ann",
                b"\x04\xc3\xa9",
                b"\x04\r\n",
                b"\x80\x01" + b"x" * 64,
            )
            for _ in range(3)
        ]
        encoded_fields[1] = self.pick(
            *[encoded_fields[1]] * 12,
            b"\x02\xff",
            b"\x01",
            b"\xfe\xff\xff\xff\x0f",
            b"\xff" * 11,
        )
        return (
            self.pick(*[b"\0\0\0\0\1"] * 9, b"\0\0\0\0\2", b"\1\0\0\0\1")
            + b"".join(encoded_fields)
            + self.pick(*[b"\0"] * 9, b"\2")
        )

    def _price_rules(self, _):
        return self.pick("view,50", "cart,0", "buy,25", "view,81", ",5", "buy,-1")

    def file_lines(self):
        line_counts: dict[str, int] = {}
        for seq, _, event_time in self.arrivals(900, 0, 1, 499, 500, 1000):
            timestamp = event_time.isoformat(" ", self.pick("seconds", "milliseconds"))
            url = f"u{self.key(30)}"
            int_fields = [
                self.pick(
                    *["3", "-07", '"4"', "", '""'] * 4, "+1", " 1", "2147483648", "1.0"
                )
                for _ in range(2)
            ]
            product = self.pick(
                "tea",
                "tea",
                " tea",
                '"a,b"',
                '"say ""hi"""',
                '""""',
                "",
                'a"b',
                '"open',
                '"x"y',
                "a,b",
                '"' + "x" * 9000 + '"',
            )
            timestamp_field = self.pick(
                *[timestamp] * 12,
                f'"{timestamp}"',
                "",
                timestamp + "0",
                "2023-02-29 00:00:00",
            )
            order_line = f"{int_fields[0]},{product},{int_fields[1]},{timestamp_field}"
            path, text = self.pick(
                *[
                    (
                        self.pick(
                            "orders/a.csv",
                            "orders/b/c.csv",
                            "orders/a.csv.tmp",
                            "orders/d.txt",
                            "old/orders/a.csv",
                        ),
                        self.pick(*[order_line] * 9, "", "#x"),
                    )
                ]
                * 5,
                (
                    "weblog/documents/a",
                    self.pick(
                        f"{url}|xsolvanetrelmic",
                        f"{url}|Solvane trelmic",
                        f"{url}|solvane|trelmic",
                    ),
                ),
                (
                    "weblog/ranks/a",
                    f"{self.pick(40, 41, '099', '+50')}|{url}|{self.pick(1, 1, '')}",
                ),
                (
                    "weblog/visits/a",
                    f"ip|{url}|{self.pick('2023-01-01', '2022-01-01', '2024-01-01', '2023-01-01|', '2023')}",
                ),
                (
                    "music/mismatches/a",
                    self.pick(
                        "ERROR: <s2 t> x",
                        "ERROR: <s3  t>",
                        " ERROR: <s4 t>",
                        "ERROR: < t>",
                        "ERROR: <s5 t u>",
                    ),
                ),
            )
            line_counts[path] = line_counts.get(path, 0) + 1
            yield seq, path, line_counts[path], text

    def graph_vertices(self):
        for vertex in [*range(-1, 55), 2**62, 500]:
            yield vertex, self.pick("a", "a", "A", "", None), self.maybe(
                self.random.random()
            ), self.maybe(self.random.random())

    def graph_edges(self):
        edges = [
            self.pick((self.key(60), vertex), (vertex, self.key(60)))
            for vertex in self.random.choices(range(60), k=220)
        ]
        for src, dst in [*edges, *edges[:20], (70, 70), (2**62, -(2**62))]:
            yield src, dst, self.pick(
                0.5, 1.0, 1.0, 2.25, 7.0, 0.0, -1.0, None
            ), self.pick("link", "link", "cite", "owns", "Owns", None)
        yield from ((vertex, vertex + 1, 1.0, "owns") for vertex in range(100, 115))
        yield from [
            (-1, 100, 0.25, "link"),
            (-1, 1, 3.0, "link"),
            (1, 108, 9.0, "link"),
        ]

    def song_plays(self):
        for _ in range(400):
            listener = (
                self.pick(*TEXTS) if self.random.random() < 0.2 else f"l{self.key(40)}"
            )
            yield listener, self.maybe(
                self.pick(*[f"s{self.key(50)}"] * 9, "", "t\tab")
            ), self.pick(0, 1, 1, 2, -1, INT_MAX, None)

    def feature_points(self):
        for i in range(300):
            x = 1000.0 if i < 14 else 1000 + self.random.gauss(0, 3)
            label = self.pick(0, 1, 2, None)
            vector = (
                [
                    0.1,
                    *(self.random.gauss(label or 0, stddev) for stddev in range(1, 8)),
                ]
                if label != 2
                else [0.1] * 8
            )
            edge_case_vectors = (
                None,
                [],
                [0.0] * 8,
                vector[:7],
                [*vector[:7], None],
                [*vector[:7], math.nan],
                [*vector[:7], -math.inf],
            )
            response = self.pick(
                *[2 * x + self.random.random()] * 12, math.nan, math.inf, None
            )
            features = (
                vector if label == 2 else self.pick(*[vector] * 40, *edge_case_vectors)
            )
            yield 3 * i - 9, self.pick(*[x] * 30, math.nan, None), self.maybe(
                self.random.gauss(0, 3)
            ), response, label, features

    def documents(self):
        vocabulary = [f"w{i}" for i in range(40)] + [
            "İstanbul",
            "\u212aelvin",
            "naïve",
            "A_b",
            "x\\n",
            "\ufeff",
            "\0",
        ]
        for doc_index in range(60):
            text = self.pick(" ", "\r\n", "\t", "-").join(
                self.random.choices(vocabulary, k=self.pick(0, 1, 5, 300))
            )
            yield doc_index - 5, self.maybe(text), "en", "web", len(text)

    def labels(self):
        return []

    benchmark = labels

    def pages(self):
        urls = [
            "HTTP://Ex.COM",
            "a://b/c?page=7&page=8#f",
            "x?u=a://b&page=",
            "#a://b",
            "://?xpage=1&page=12345",
            "a://É/\n?a?&page=é=",
            "",
            None,
        ]
        for page_id, url in enumerate([*urls, "http://long/" + "x" * 200]):
            yield page_id, url, self.pick(*TEXTS)

    def embeddings(self):
        for vector_id in range(40):
            vector = [self.random.gauss(0, 1) for _ in range(64)]
            yield vector_id, self.pick(
                *[vector] * 9,
                None,
                [0.0] * 64,
                vector[1:],
                [None, *vector[1:]],
                [math.nan, *vector[1:]],
            ), 0

    def events(self):
        for seq, _, event_time in self.arrivals(200, 0, 60_000, 3_600_000):
            yield seq, self.maybe(event_time), self.maybe(self.key(9)), self.pick(
                "view", "click", None
            ), self.maybe(1.5), self.pick('{"k": 1}', "{", None)

    def region(self):
        return enumerate(["AFRICA", "AMERICA", "ASIA", "EUROPE"])

    def nation(self):
        return [
            (key, f"NATION_{key}", region_key)
            for key, region_key in enumerate([2, 2, 0, 1, 3])
        ]

    def customer(self):
        for key in range(150):
            yield key, self.pick(*TEXTS), self.maybe(self.key(5)), self.pick(
                -5.0, 10.0, 5000.0, 9000.0, None
            ), self.pick("BUILDING", "BUILDING", "building", None)

    def supplier(self):
        return [
            (
                key,
                self.pick(*TEXTS),
                self.maybe(self.key(5)),
                self.pick(-1.0, 1.0, None),
            )
            for key in range(8)
        ]

    def part(self):
        for key in range(20):
            yield key, self.pick("red bolt", "blue nut"), self.pick(
                "Brand#23", "Brand#23", "brand#23", None
            ), self.pick("ECONOMY", "PROMO", None), self.pick(3, 15), 9.5

    def _day(self):
        earlier_dates = (
            "1995-03-14",
            "1995-03-15",
            "1995-03-16",
            "1996-01-01",
            "1996-01-31",
            "1996-04-01",
            "1998-09-03",
            "1998-12-01",
            "1999-01-31",
        )
        later_dates = (
            "1999-06-01",
            "1999-12-31",
            "2000-01-31",
            "2000-02-01",
            "2000-12-31",
            "2001-01-01",
            "2001-02-01",
            "2001-04-03",
        )
        return self.maybe(
            datetime.fromisoformat(self.pick(*earlier_dates, *later_dates))
            + timedelta(milliseconds=self.pick(0, 0, -1, 1))
        )

    def orders(self):
        for key in range(200):
            yield key, self.maybe(self.key(160)), self.pick("O", "F"), self.pick(
                1.5, 2.5, 99.0, None
            ), self._day(), self.pick(
                "1-URGENT", "4-NOT\nSPECIFIED", "not specified", "", None
            )

    def lineitem(self):
        for _ in range(900):
            keys = self.key(210), self.maybe(self.key(22)), self.maybe(self.key(9)), 1
            amounts = (
                self.pick(1.0, 5.0, 50.0, 150.0),
                self.random.uniform(-10, 100),
                self.pick(0.0, 0.05, 0.07, 0.08),
                0.02,
            )
            yield *keys, *map(self.maybe, amounts), self.pick(
                "A", "N", "N", "r", "R", None
            ), self.pick("O", "", None), self._day()

    def wholesale_records(self):
        def make_record(key, kind, **fields):
            foreign_keys = {
                "partkey": self.maybe(self.key(14)),
                "suppkey": self.maybe(20 + self.key(42)),
            }
            return {
                "record_key": key,
                "kind": self.pick(*[kind] * 20, kind.title()),
                **foreign_keys,
                kind: self.maybe(fields),
            }

        for key in range(12):
            yield make_record(
                key,
                "part",
                p_name=self.pick("forest green", "forest", "Forest", " forest", None),
            )
        for key in range(20, 60):
            yield make_record(
                key,
                "supplier",
                s_name=self.pick(*TEXTS),
                s_nationkey=self.pick(3, 3, 3, 1, None),
            )
        for key in range(100, 400):
            yield make_record(
                key, "partsupp", ps_availqty=self.pick(0, 5, 6, 10, INT_MAX, None)
            )
        ship_dates = (
            date(1993, 12, 31),
            date(1994, 1, 1),
            date(1994, 12, 31),
            date(1995, 1, 1),
            None,
        )
        for key in range(400, 2_000):
            yield make_record(
                key,
                "lineitem",
                l_quantity=self.pick(10.0, 10.0, -1.0, None),
                l_shipdate=self.pick(*ship_dates),
            )

    def retail_dimensions(self):
        """Yield dimension rows. Each dimension's surrogate keys start at a different multiple of 100."""
        days = "1999-03-01 1999-03-06 1999-03-07 1999-03-20 2000-08-22 2000-08-23 2000-09-06 2001-04-02 2001-04-09"
        days = map(
            date.fromisoformat,
            f"{days} 2001-10-31 2001-11-01 2002-01-01 2002-06-01".split(),
        )
        texts = [self.pick("a|b", "two\nlines", "", None) for _ in range(8)]
        item_hierarchies = [
            (1, 1, 1),
            (1, 1, 1),
            (1, 1, 2),
            (1, 2, 1),
            (2, 1, 1),
            (None, 1, 1),
            (3, 3, 3),
            (4, 4, 4),
        ]
        dimensions = {
            "date_dim": [
                {
                    "d_date": day,
                    "d_year": day.year,
                    "d_moy": day.month,
                    "d_week_seq": day.toordinal() // 7,
                }
                for day in days
            ],
            "item": [
                {
                    "i_item_id": "a",
                    "i_item_desc": text,
                    "i_brand_id": brand_id,
                    "i_class_id": class_id,
                    "i_category_id": category_id,
                }
                for text, (brand_id, class_id, category_id) in zip(
                    texts, item_hierarchies, strict=True
                )
            ],
            "customer": [
                {"c_customer_id": f"c{i}", "c_last_name": self.pick(*TEXTS)}
                for i in range(24)
            ],
            "store": [
                {"s_store_id": text, "s_store_name": "shop"} for text in texts[:4]
            ],
            "catalog_page": [{"cp_catalog_page_id": text} for text in texts[:4]],
            "web_site": [{"web_site_id": text} for text in texts[4:]],
            "warehouse": [{"w_warehouse_name": text} for text in texts[2:6]],
            "customer_demographics": [
                {"cd_marital_status": status} for status in "DDDd"
            ],
            "household_demographics": [
                {"hd_buy_potential": potential} for potential in (*[">10000"] * 3, None)
            ],
            "promotion": [{}],
        }
        for dim_index, (kind, rows) in enumerate(dimensions.items()):
            for row_index, fields in enumerate([*rows, None]):
                yield {
                    "dim_sk": 100 * dim_index + row_index,
                    "kind": kind,
                    kind: fields,
                }

    def retail_lines(self):
        key_ranges = {
            "sold_date_sk": (0, 14),
            "ship_date_sk": (0, 5),
            "returned_date_sk": (0, 14),
            "customer_sk": (200, 25),
        }
        key_ranges |= {
            "store_sk": (300, 6),
            "catalog_page_sk": (400, 6),
            "web_site_sk": (500, 6),
            "promo_sk": (900, 4),
        }
        key_ranges |= {"cdemo_sk": (700, 5), "hdemo_sk": (800, 5)}
        amount_columns = "list_price ext_list_price ext_sales_price net_profit return_amt net_loss".split()
        for _ in range(6_000):
            line = {
                name: self.maybe(start + self.key(count))
                for name, (start, count) in key_ranges.items()
            }
            line |= {
                name: self.maybe(
                    Decimal(self.pick("0.01", "-3.50", "20.00", "99999.99"))
                )
                for name in amount_columns
            }
            line |= {
                name: self.maybe(Decimal("1.25"))
                for name in ("ext_wholesale_cost", "ext_discount_amt")
            }
            line["channel"] = self.pick(*["store", "catalog", "web"] * 5, "Web")
            line["is_return"] = self.random.random() < 0.3
            line |= {
                "order_number": self.key(6),
                "item_sk": self.pick(*[100 + self.key(10)] * 9, 300),
            }
            yield from [line | {"quantity": self.pick(0, 5, 6, None)}] * self.pick(
                1, 1, 1, 2
            )

    def retail_inventory(self):
        for _ in range(400):
            yield 100 + self.key(10), 600 + self.key(6), self.key(5), self.pick(
                0, 4, 5, None
            )
