"""Small, randomized synthetic input tables with nulls, ties, duplicates, cycles and edge-case strings."""

import json
from random import Random
from typing import Any

from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, PURCHASE_COLUMNS
from tests.support import make_timestamp

MISSING_VALUES = [None, "", "NA", "nan", "#N/A N/A"]
TEXTS = [
    "plain",
    "Plain",
    " padded ",
    " ",
    "None",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "#hash",
    "é",
    "é",
    "😀",
    "～",
    "007",
]
LONG_TEXTS = ["😀" * 20, "x" * 21, "x" * 50 + " "]
NUMBERS = [
    "2001",
    "2001.0",
    "-2.9",
    " 7 ",
    "+5",
    ".5",
    "5.",
    "1.2e5",
    "12e-1",
    "0.005",
    "-0.005",
    "2147483647.9",
    "2147483648",
    "99999999.994",
    "99999999.995",
    "999999999999999999",
    "1e18",
    "1e30",
    "12,500",
    "1d",
    "inf",
    "7\n",
]
CONDITIONS = ["New", "Used", "Certified Pre-Owned"] * 3 + ["used", "Used ", "Salvage"]
STATES = (
    ["success"] * 5
    + ["failed"] * 3
    + ["upstream_failed"] * 4
    + ["skipped", "running", "Success", None]
)
ROLES = ["Admin", "Op", "User", "Viewer", "Public", "admin", "north", "south"]
ACTIONS = ["read", "read", "edit", "delete", "Read", None]
DAGS = [f"dag_{i}" for i in range(12)]
TASKS = ["a", "B", "c", "d", "e", "f", "é"]
DATASETS = [f"set_{i}" for i in range(14)]
RESOURCES = [
    "DAGs",
    "Logs",
    "DAG:",
    "DAG:retired",
    None,
    *[f"DAG:{dag}" for dag in DAGS[:3]],
]


class EdgeCaseTables(Random):
    """Generate tables that satisfy only the key and nullability constraints the jobs rely on."""

    def tables(self) -> dict[str, list]:
        return {
            "customer_info": self._delivered(150, [-1, 2, 3, 9], self._customer),
            "product_purchases": self._delivered(400, [0, 2, 5], self._purchase),
            "car_details": self._delivered(300, [0, 4, 6], self._car),
            "landed_files": [self._file(file_id) for file_id in range(-3, 120)],
            "user_inserts": [
                self._insert(row_id) for row_id in self.sample(range(-50, 900), 200)
            ],
            "dags": [self._dag(dag) for dag in DAGS[1:]],
            "dag_tasks": [
                self._task(dag, task) for dag in DAGS for task in self.sample(TASKS, 6)
            ],
            "task_attempts": self._with_copies(self._attempts()),
            "dataset_updates": self._with_copies(
                [self._update(update_id) for update_id in range(-5, 200)]
            ),
            "accounts": [self._account(user_id) for user_id in range(25)],
            "role_grants": [
                (self.choice(ROLES), self.choice(ACTIONS), self.choice(RESOURCES))
                for _ in range(70)
            ],
            "access_log": self._with_copies(
                [self._event(event_id) for event_id in range(-5, 900)]
            ),
        }

    def _mostly(
        self, default: Any, alternatives: list | None = None, rate: float = 0.1
    ) -> Any:
        return self.choice(alternatives or [None]) if self.random() < rate else default

    def _some(self, values: list, max_size: int) -> list | None:
        return self._mostly(
            [
                self._mostly(self.choice(values))
                for _ in range(self.randint(0, max_size))
            ]
        )

    def _hot(self, values: list | range) -> Any:
        return self._mostly(self.choice(values), [values[1]], 0.35)

    def _with_copies(self, rows: list) -> list:
        rows += self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def _delivered(self, count: int, batch_ids: list[int], make_record: Any) -> list:
        records = self._with_copies([make_record() for _ in range(count)])
        row_ids = self.sample(range(-1500, 3000), len(records))
        return [
            (row_id, self.choice(batch_ids), *record)
            for row_id, record in zip(row_ids, records)
        ]

    def _text(self, rate: float = 0.04) -> str | None:
        return self._mostly(self.choice(TEXTS), MISSING_VALUES, rate)

    def _customer(self) -> list:
        details = [self._mostly("same", [self._text(0.2)], 0.2) for _ in range(4)]
        return [self._mostly(self.randrange(40)), *details, self._text()]

    def _purchase(self) -> list:
        price = self._mostly(
            self.randrange(10_000) / 100,
            [None, float("nan"), 0.0, 12500000.5, 1e-7],
            0.2,
        )
        customer_id = self._mostly(self._hot(range(50)))
        return [
            self._mostly(self.randrange(300)),
            customer_id,
            self._text(),
            price,
            self._mostly(self.randint(-2, 9)),
        ]

    def _typed_in_purchase(self) -> list:
        return [self._mostly(value, NUMBERS, 0.3) for value in self._purchase()]

    def _car(self) -> list:
        car = {
            name: self._mostly(self._text(0.01), LONG_TEXTS, 0.03)
            for name in CAR_COLUMNS.names
        }
        car |= {
            name: self._mostly("1999", NUMBERS + MISSING_VALUES, 0.3)
            for name in ("car_model_year", "mileage", "price")
        }
        car["registration"] = self._mostly(
            f"0{self._hot(range(60))}", ["😀" * 10, "01 ", "x" * 11, *MISSING_VALUES]
        )
        car["condition"] = self.choice(CONDITIONS)
        car["fuel_type"] = self._mostly("Battery", TEXTS, 0.5)
        return list(car.values())

    def _csv_line(self, fields: list) -> str:
        def format_field(text: str) -> str:
            needs_quotes = (
                text.startswith('"')
                or any(char in text for char in ",\r\n")
                or self.random() < 0.1
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(
            format_field("" if field is None else str(field)) for field in fields
        )

    def _csv(self, dataset: str) -> str:
        header, make_record = {
            "customers": (CUSTOMER_COLUMNS.names, self._customer),
            "purchases": (PURCHASE_COLUMNS.names, self._typed_in_purchase),
            "cars": (CAR_COLUMNS.names, self._car),
        }[dataset]
        header = self._mostly(
            header,
            [header[::-1], header[1:], ["", "ID", *header, header[0], "channel"]],
            0.3,
        )
        records = [make_record() for _ in range(self.randint(0, 4))]
        lines = [
            header,
            *[
                self._mostly(record, [record[:-2], [*record, "extra"], [""]], 0.08)
                for record in records
            ],
        ]
        return self.choice(["\n", "\r\n", "\n\n"]).join(
            map(self._csv_line, lines)
        ) + self.choice(["", "\n", "\r\n"])

    def _json(self) -> str:
        rows = {
            index: self._purchase()
            for index in self.sample(range(20), self.randint(0, 5))
        }
        document = {
            name: {
                index: self._mostly(row[col_index], NUMBERS)
                for index, row in rows.items()
                if self.random() < 0.9
            }
            for col_index, name in enumerate(PURCHASE_COLUMNS.names)
            if self.random() < 0.9
        }
        text = json.dumps(document | {"other": {"99": 1}}).replace("NaN", "3.0")
        return self._mostly(text, [text[:-1], text[:20], text + " junk"], 0.2)

    def _file(self, file_id: int) -> tuple:
        dataset = self.choice(["customers", "purchases", "cars"])
        file_format = self._mostly("csv", ["json"], 0.25)
        text = self._csv(dataset) if file_format == "csv" else self._json()
        content = self._mostly(text, [None, "", "\n", "a\n1"], 0.2)
        return (
            file_id,
            dataset,
            self.choice(["one", "two"]),
            file_format,
            make_timestamp(self.randrange(40)),
            content,
        )

    def _insert(self, row_id: int) -> tuple:
        supplied_columns = [
            name for name in ("id", "city", "is_active", None) if self.random() < 0.4
        ]
        supplied_columns += self._mostly(["name", "age"], [["name"], ["age"]], 0.03)
        name, city = (
            self._mostly(self._text(0.1), ["😀" * 50, "x" * 50 + " "], 0.05)
            for _ in range(2)
        )
        is_active = self.choice([True, False, None])
        user_id = self._mostly(self.randint(-300, -1))
        return (
            row_id,
            self.randrange(90),
            supplied_columns,
            user_id,
            name,
            self._mostly(30, rate=0.02),
            city,
            is_active,
        )

    def _dag(self, dag: str) -> tuple:
        schedule = self.choice([None, 0, 1, 7, 60, 60])
        sla = self.choice([None, 0, 20, 40])
        retries = self.choice([None, 0, 2])
        recipient = self._mostly(f"{dag}@x.example")
        return dag, "team", schedule, self._some(DATASETS, 4), sla, retries, recipient

    def _task(self, dag: str, task: str) -> tuple:
        preceding_tasks = TASKS[: TASKS.index(task)] or ["deleted"]
        upstream = self._some(self._mostly(preceding_tasks, [TASKS], 0.15), 4)
        outlets = self._some(DATASETS, 2) if self.random() < 0.2 else None
        queue = self.choice(["fast", "slow", None])
        task_type = self.choice(["branch", "python", None])
        return (
            dag,
            task,
            task_type,
            queue,
            self.choice([None, None, 30]),
            upstream,
            outlets,
        )

    def _attempts(self) -> list:
        dates = [
            make_timestamp(0),
            make_timestamp(60),
            make_timestamp(420),
            make_timestamp(3600.5),
            make_timestamp(86399),
            make_timestamp(0, days=1),
            make_timestamp(0, days=9),
            make_timestamp(-30, days=12),
        ]
        keys = {
            (self._hot(DAGS), self.choice(dates), self.choice(TASKS), self.randrange(4))
            for _ in range(1500)
        }
        rows = []
        for key in sorted(keys):
            offset = (key[1] - make_timestamp()).total_seconds()
            delays = [
                self.choice(range(low, low + 50, 10)) + self._mostly(0, [0.25])
                for low in (-10, 0, 10)
            ]
            timestamps = [
                self._mostly(make_timestamp(offset + delay)) for delay in delays
            ]
            run_type = self.choice(["scheduled", "manual", "manual", "dataset"])
            queue_and_worker = [
                self._mostly(self.choice(["fast", "slow"])),
                self._mostly(self.choice(["w1", "w2", "W1"])),
            ]
            rows.append(
                (
                    *key,
                    run_type,
                    self.choice(STATES),
                    *queue_and_worker,
                    *timestamps,
                    make_timestamp(days=self.randrange(15)),
                )
            )
        return rows

    def _update(self, update_id: int) -> tuple:
        updated_at = make_timestamp(self.choice([0, 60, 61, 420, 5000, 90000.5]))
        return (
            update_id,
            self._hot(DATASETS[:-1]),
            self._mostly(self.randrange(5)),
            updated_at,
            None,
        )

    def _account(self, user_id: int) -> tuple:
        is_active = self._mostly(True, [False, None], 0.25)
        return (
            user_id,
            f"user{user_id}",
            f"user{user_id}@x.example",
            is_active,
            self._some(ROLES, 3),
        )

    def _event(self, event_id: int) -> tuple:
        action = self.choice([*ACTIONS, "login", "logout", "LOGIN"])
        ts = make_timestamp(self.randrange(4) * 1800, days=self.choice([0, 1, 6, 7]))
        return (
            event_id,
            ts,
            self._mostly(self._hot(range(4, 30))),
            action,
            self.choice(RESOURCES),
        )
