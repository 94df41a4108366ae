"""Generate a small shop dataset with ties, boundary values, hot keys and malformed data.

All data is synthetic, and the corrupt payloads are intentional. Timestamps use coarse intervals
and IDs have low cardinality, so timestamp ties and exact boundary values occur frequently.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at, record
from tillstream.sources.tables import SCHEMAS

EDGE_CASE_IDS = ["P1", " p1", "", 'q"\\\t', "ж\U0001f6d2", "ж！"]
PRODUCTS = ["hot"] * 8 + [f"p{n}" for n in range(12)] + EDGE_CASE_IDS
WORDS = [
    *[
        "чай",
        "чайник",
        "чайники",
        "Чашка",
        "кофе",
        "КОФЕ",
        "mug",
        "mugs",
        "muck",
        "tea_set",
    ],
    *[
        "1.5",
        "0,75",
        "x1",
        "café",
        "\U00010400ab",
        "lamp",
        "lamb",
        "clamp",
        "ΟΔΟΣx",
        "red",
    ],
]
BANNED_TERMS = [
    "rifle",
    "RIFLES",
    "fle",
    "a.c*",
    "50%_off",
    "яд крысиный",
    "p11",
    "\\E(x",
]
LOGINS = (
    ["script"] * 4
    + [f"u{n}" for n in range(9)]
    + ["U1", "", "я\U0001f6d2", "я！", None]
)
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "{}",
    "{",
    "text",
    b"\xff\xfe{",
    "\ufeff{}",
    "{'a':1}",
]
RAW_QUANTITIES = ["1", "2", " 2", "-1", "2.5", "007", "", None, '1,"productId":"x"']
NON_FINITE_VALUES = [None, float("nan"), float("inf"), float("-inf")]
SCRAPE_INTERVALS = [15] * 6 + [7.5, 22.5, 30, 60, 300, 900]
DAY_OFFSETS = [0, 0, 1, 6, 7, 13, 14, 20, 27, 28, 34, 35, 41, 42, 48, 49, 55]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> None:
        for name, schema in SCHEMAS.items():
            data = getattr(self, name)()
            self.random.shuffle(data)
            pq.write_table(
                create_arrow_table(schema, data), output_dir / f"{name}.parquet"
            )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self, step_seconds: float, max_steps: int):
        return at(
            step_seconds * self.random.randrange(-max_steps, max_steps),
            days=self.pick(DAY_OFFSETS),
        )

    def phrase(self, typical_max_words: int) -> str:
        word_count = self.pick([self.random.randint(0, typical_max_words)] * 9 + [40])
        return self.pick(" -,").join(self.random.choices(WORDS, k=word_count))

    def json_object(self, fields: list[tuple[str, str]]) -> str:
        fields = [field for field in fields if self.chance(0.96)]
        if self.chance(0.05):
            fields.append(
                (self.pick(fields or [("a", "")])[0], self.pick(['"7"', "7", "null"]))
            )
        if self.chance(0.1):
            extra_values = [
                '{"a":[1,2.5,"x"],"b":{"c":true}}',
                "[]",
                "[[1e2],{}]",
                '{"a":null}',
                "NaN",
            ]
            fields.append(
                (self.pick(["extra", "extra.a", "Extra"]), self.pick(extra_values))
            )
        self.random.shuffle(fields)
        text = "{" + ",".join(f'"{name}": {value}' for name, value in fields) + "}"
        return self.pick([text] * 20 + [f" {text} and more }}", text[:-3], f"[{text}]"])

    def log(
        self, topic: str, count: int, make_payload, step_seconds: float
    ) -> list[tuple]:
        offsets, records = [0, 3_000_000_000, 16_380], []
        for _ in range(count):
            partition = self.pick([0, 0, 1, 2])
            offsets[partition] += self.pick([1] * 8 + [2, 20_000])
            timestamp = self.moment(step_seconds, 12)
            value = (
                self.pick(MALFORMED_PAYLOADS)
                if self.chance(0.08)
                else make_payload(timestamp)
            )
            if records and self.chance(0.15):
                value = records[-1][5]
                timestamp = records[-1][3] + (at(self.pick([0, 10, 11])) - at())
            key = self.pick([None] * 5 + [b"", b"k\xff"])
            headers = self.pick([None] * 5 + [[], [("b", b"\x00"), ("a", None)]])
            records.append(
                record(
                    offsets[partition], value, timestamp, partition, topic, key, headers
                )
            )
        return records + self.random.choices(records, k=count // 10) + [records[0]] * 20

    def order(self, timestamp) -> str:
        epoch_seconds = int(timestamp.timestamp())
        boundary_times = [0, -1, 4_102_444_799, 4_102_444_800]
        event_times = [epoch_seconds] * 9 + [
            epoch_seconds - 86_400,
            epoch_seconds + 1_800,
            *boundary_times,
        ]
        edge_quantities = [
            "0",
            "-3",
            "2147483647",
            "2147483648",
            "2.0",
            "1e1",
            '"2"',
            "null",
            "two",
            "[1]",
        ]
        product_id = self.pick(
            [json.dumps(self.pick(PRODUCTS))] * 20 + ["7", '{"sku":1}', "null"]
        )
        quantity = self.pick(edge_quantities if self.chance(0.2) else "123")
        fields = {
            "productId": product_id,
            "quantity": quantity,
            "timestamp": self.pick(event_times),
        }
        if self.chance(0.5):
            return (
                "{"
                + ",".join(f'"{name}":{value}' for name, value in fields.items())
                + "}"
            )
        return self.json_object(list(fields.items()))

    def product(self, _=None) -> str:
        def make_text_field(value: str) -> str:
            if self.chance(0.15):
                value += " " + self.pick(["", "-"]).join(self.pick(BANNED_TERMS))
            return json.dumps(value, ensure_ascii=self.chance(0.3))

        numeric_prices = ["5", "5.00", "5.005", "-0.005", "1e2", "1e8"]
        prices = [*numeric_prices, '"7.5"', '"-1"', '"1e2"', '"7,5"', "true"]
        fields = {
            "id": json.dumps(self.pick(PRODUCTS + ["unsold"])),
            "name": make_text_field(self.phrase(4)),
            "category": self.pick(
                ['"Tea"', '"Tea"', '"tea"', '"Red lamp"', '""', "null"]
            ),
            "price": self.pick(prices),
            "description": make_text_field(self.phrase(8)),
        }
        return self.json_object(list(fields.items()))

    def order_log(self) -> list[tuple]:
        return self.log("orders", 700, self.order, 600)

    def product_log(self) -> list[tuple]:
        return self.log("products_raw", 220, self.product, 600)

    def recommend_log(self) -> list[tuple]:
        def make_request(_) -> str:
            action = self.pick(['"recommendation_request"'] * 9 + ['"other"'])
            return self.json_object(
                [("user", json.dumps(self.pick(LOGINS))), ("action", action)]
            )

        return self.log("recommendations", 700, make_request, 20)

    def consumer_commits(self) -> list[tuple]:
        return [
            (
                commit_id,
                self.pick(["mirror", "totals"]),
                self.pick(["orders", "orders", "products_raw", "gone"]),
                self.pick([0, 0, 2, 9]),
                self.moment(600, 12),
                self.pick([None, 0, 5, 100_000, 300_000]),
            )
            for commit_id in range(120)
        ]

    def banned_lists(self) -> list[tuple]:
        def make_body() -> bytes | None:
            lines = [
                self.padded(term)
                for term in self.random.choices(BANNED_TERMS + [""], k=8)
            ]
            return self.pick(["\n", "\r\n", "\r"]).join(lines).encode()

        bodies = [make_body() for _ in range(7)] + [None, b"rifle\n\xe9", b""]
        self.random.shuffle(bodies)
        versions = [
            (n, at(days=self.pick(DAY_OFFSETS[2:-1])), body)
            for n, body in enumerate(bodies)
        ]
        return [*versions, (-1, at(days=55), make_body()), (20, at(days=55), None)]

    def padded(self, term: str) -> str:
        return self.pick(["", "", " \t"]) + term + self.pick(["", "", "\x0b ", "\xa0"])

    def candidate_terms(self) -> list[tuple]:
        long_term = '"category": "red lamp","price": 5'
        terms = [
            *BANNED_TERMS,
            "~",
            "é",
            "k,",
            "чайник чай",
            long_term,
            long_term + "x",
            "",
        ]
        return [
            (0, None),
            *((n, self.padded(term)) for n, term in enumerate(terms * 2, 1)),
        ]

    def catalog_files(self) -> list[tuple]:
        def make_body() -> str:
            lines = [
                self.pick([self.product()] * 6 + ["", " \t", "\x0c"]) for _ in range(8)
            ]
            newline = self.pick(["\n", "\r\n", "\r"])
            return (
                self.pick(["", "", "\ufeff"])
                + newline.join(lines)
                + self.pick(["", newline, newline * 2])
            )

        bodies = [make_body() for _ in range(8)] + [
            None,
            "",
            "\n",
            '{"id":"new","name":"a\u2028b\x85"}',
        ]
        return [(n, "feed.json", at(days=n % 2), body) for n, body in enumerate(bodies)]

    def client_calls(self) -> list[tuple]:
        def make_call(call_id: int) -> tuple:
            command = self.pick(
                ["order"] * 9 + ["search"] * 5 + ["recommend", "Order", None]
            )
            phrase, word = self.phrase(3), self.pick(WORDS)
            edge_queries = [
                f'"{phrase}"',
                f"{word[:2]}*",
                word[1:],
                f"{word}я",
                "*",
                "rifle",
            ]
            queries = [phrase] * 4 + edge_queries
            argument = self.pick(queries if command == "search" else PRODUCTS)
            login = self.pick(LOGINS)
            terminal = self.pick(
                [None, 0] if self.chance(0.02) else [LOGINS.index(login) // 2]
            )
            quantity = self.pick(RAW_QUANTITIES)
            argument = None if self.chance(0.03) else argument
            return (
                call_id,
                self.moment(900, 5),
                terminal,
                login,
                command,
                argument,
                quantity,
            )

        return [make_call(call_id) for call_id in range(900)]

    def search_responses(self) -> list[tuple]:
        def make_hit(index: int) -> str:
            product = {
                "id": self.pick(PRODUCTS),
                "name": self.phrase(3),
                "price": "2.555",
            }
            source_json = self.pick([json.dumps(product)] * 8 + ["null", "3"])
            source_field = "" if self.chance(0.1) else f',"_source":{source_json}'
            score = self.pick(["1.5", "2", "null", '"high"'])
            hit_json = f'{{"_id":"d{index}","_score":{score}{source_field}}}'
            return self.pick([hit_json] * 20 + ["null", "5"])

        def make_body() -> str | None:
            hits = ",".join(map(make_hit, range(self.random.randint(0, 4))))
            valid_body = f'{{"took":1,"hits":{{"total":9,"hits":[{hits}]}}}}'
            invalid_bodies = [
                None,
                valid_body[:-2],
                "<html>",
                '{"hits":7}',
                '{"error":{}}',
            ]
            return self.pick([valid_body] * 12 + invalid_bodies)

        return [(call_id, at(), make_body()) for call_id in range(700, 920)]

    def metric_samples(self) -> list[tuple]:
        def make_series(
            site: str, job: str, instance: str, metric: str, labels: str
        ) -> list[tuple]:
            elapsed_seconds, value, rows = 0, 0.0, []
            for _ in range(130):
                elapsed_seconds += self.pick(SCRAPE_INTERVALS) if metric == "up" else 60
                if metric == "up":
                    value = self.pick([value] * 12 + [0.0, 0.0, 1.0, 2.0])
                elif metric.endswith("_total"):
                    value = self.pick([value + self.random.randint(0, 90)] * 15 + [3.0])
                else:
                    value = self.pick(
                        [10.0, 11.0, 12.0, 13.0] * 5 + [17.0, 18.0, -500.0]
                    )
                reported_value = self.pick([value] * 40 + NON_FINITE_VALUES)
                rows.append(
                    (
                        at(elapsed_seconds, hours=23),
                        site,
                        job,
                        instance,
                        metric,
                        labels,
                        reported_value,
                    )
                )
            return rows

        metrics = [
            ("up", ""),
            ("request_wait_ms", ""),
            *(("messages_in_total", t) for t in "ab"),
        ]
        brokers = [
            (site, "kafka_brokers", instance)
            for site in "AB"
            for instance in ("b1", "b2")
        ]
        series_keys = [(*broker, *metric) for broker in brokers for metric in metrics]
        series_keys += [
            (*brokers[0], "up", 'zone="2"'),
            ("A", "zookeeper", "b1", "up", ""),
        ]
        samples = [row for key in series_keys for row in make_series(*key)]
        samples += [
            (at(60 * n), "C", "other", "x", "flat", "", 1.0 + (n == 3))
            for n in range(9)
        ]
        samples += [
            (at(60 * n), "D", "kafka_brokers", "b1", "up", "", 0.0) for n in range(2)
        ]
        return samples + self.random.choices(samples, k=100)

    def bean_readings(self) -> list[tuple]:
        suffixes = [
            "Value",
            "[c]Value",
            "[a[1]]Value",
            "[]Value",
            "Count",
            "ValueMax",
            "\nValue",
        ]
        prefixes = [
            f"x kafka{separator}server<type=T, name=a, name=N>" for separator in ".-"
        ]
        beans = [prefix + suffix for prefix in prefixes for suffix in suffixes]
        values = [1.0, None, float("nan")]
        return [
            (at(), "A", "b1", bean, self.pick(values))
            for bean in [*beans, *beans, None, ""]
        ]
