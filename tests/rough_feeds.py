"""Small feeds of dirty test data. All names, tax IDs, addresses and corrupt lines are synthetic.

The data is skewed: one customer, account, counterparty, transaction id and timestamp each cover many of the rows.
Amounts and timestamps cover every boundary value, and sequence numbers are out of order relative to delivery dates.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.feeds import SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_IDS = [None, "", " ", "c1", "C1 ", "Ç", "～", "\U0001f600"]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -19.9,
    -1e12,
    math.nan,
    math.inf,
    -math.inf,
    1e12,
    9999999999999.99,
]
BOUNDARY_AMOUNTS = [
    0.001,
    0.005,
    1.005,
    2.675,
    10.0,
    100.0,
    1000.0,
    9999.995,
    10000.0,
    10000.01,
    50000.0,
    50000.01,
]
DELIVERY_DAYS = [
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 7, 1),
    date(2024, 12, 1),
    date(2025, 1, 1),
]

# Month boundaries, the inactivity threshold, and hours that daylight saving skips or repeats in New York.
BASE_TIMESTAMPS = [
    datetime(2023, 8, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 3),
    datetime(2024, 12, 1),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 5, 10, 20, 60, 24 * 60, 48 * 60, 168 * 60, 720 * 60)
]
HEADER = "id_transacao;id_cliente;id_conta;data_transacao;valor_transacao;tipo_transacao;canal_transacao;descricao"


def write_feeds(output_dir: Path, feeds: dict[str, list]) -> str:
    """Write each feed as a Parquet file. Feeds missing from ``feeds`` are written with no rows."""
    for feed, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, feeds.get(feed, [])),
            output_dir / f"{feed}.parquet",
        )
    return str(output_dir)


class DirtyFeedGenerator(random.Random):
    def all(self) -> dict[str, list]:
        transactions = self.logged([self.transaction() for _ in range(2400)])
        return {
            "transacoes": transactions,
            "clientes": self.logged([self.registration() for _ in range(400)]),
            "contas": self.logged([self.extract_row() for _ in range(250)]),
            "clientes_legado": self.with_copies(
                [self.legacy_version() for _ in range(300)]
            ),
            "analises_fraude": [
                self.review(review_id, self.choice(transactions))
                for review_id in range(400)
            ],
            "linhas_csv": self.lines([self.csv_line() for _ in range(400)]),
            "linhas_json": self.lines([self.json_line() for _ in range(400)]),
        }

    def either(self, probability: float, alternatives: list, default):
        return self.choice(alternatives) if self.random() < probability else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.either(
            0.08,
            EDGE_CASE_IDS,
            self.either(0.36, [f"{prefix}1"], f"{prefix}{self.randrange(cardinality)}"),
        )

    def day(self) -> date:
        return self.either(
            0.2, DELIVERY_DAYS, date(2023, 6, 1) + timedelta(self.randrange(600))
        )

    def time(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        random_time = datetime(2023, 5, 1) + timedelta(
            seconds=self.randrange(630 * 86400)
        )
        boundary_time = (
            self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS) + jitter
        )
        return self.either(
            0.1, [BASE_TIMESTAMPS[3]], self.either(0.6, [boundary_time], random_time)
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows

    def logged(self, rows: list[tuple]) -> list[tuple]:
        return self.with_copies(
            [(3 * index - 50, *row) for index, row in enumerate(rows)]
        )

    def lines(self, texts: list[str]) -> list[tuple]:
        file_names = ["posto 1.csv", "007", "a/b=c%20+.txt", "_ação.json", ""]
        return [
            (seq, self.choice(file_names), text, self.day())
            for seq, text in enumerate(texts)
        ]

    def transaction(self) -> tuple:
        event_time = self.time()
        amount = self.either(
            0.3, BOUNDARY_AMOUNTS, round(math.exp(self.gauss(8, 2.5)), 2)
        )
        row = (
            self.either(
                0.2, [None, "", "T1", "T1", "T1", "T1"], f"T{self.randrange(5000)}"
            ),
            self.key("C", 60),
            self.key("A", 12),
            self.either(0.02, [None], event_time),
            self.either(0.08, [*EDGE_CASE_AMOUNTS, 999999999999.995], amount),
            self.either(
                0.15,
                [None, "credito", "CREDITO ", "SAQUE"],
                self.choice(["CREDITO", *["TRANSFERENCIA"] * 2]),
            ),
            self.choice(["APP", "APP", "app", "CARTAO", "", None]),
            self.key("A", 12),
            self.choice([None, "", "a||b", 'line\nbreak "quoted" \U0001f381', "  "]),
        )
        redelivered_row = (
            "T1",
            "C1",
            "A1",
            BASE_TIMESTAMPS[0],
            self.choice([0.0, -0.0, math.nan, 5.0]),
            None,
            None,
            None,
            None,
        )
        delivery_date = self.either(
            0.3,
            [self.day()],
            event_time.date() + timedelta(self.choice([1, 1, 7, 8, -2])),
        )
        return (*self.either(0.08, [redelivered_row], row), delivery_date)

    def name_and_segment(self) -> tuple:
        return self.choice(["Ana", "Ana", "ana", "Ána ", "", None]), self.choice(
            ["AGRO", "AGRO", "agro", "", None]
        )

    def registration(self) -> tuple:
        name, segment = self.name_and_segment()
        digits = f"{self.randrange(90):011d}"
        cpf = self.either(
            0.2,
            [None, "", "123", "١" * 11],
            self.choice([digits, f"{digits[:9]}-{digits[9:]}"]),
        )
        email = self.either(
            0.4,
            [
                None,
                "",
                "none",
                " A@x.example ",
                "a@X.example",
                "Á@x.example",
                "á@x.example",
            ],
            None,
        )
        email = self.either(0.5, [f"{self.randrange(40)}@x.example"], email)
        return self.key("C", 70), name, cpf, segment, email, self.time(), self.day()

    def extract_row(self) -> tuple:
        balance = self.either(
            0.4, [*EDGE_CASE_AMOUNTS, 1.005, -0.004], round(self.gauss(0, 30000), 2)
        )
        delivery_date = self.choice(
            [date(2023, 7, 1), date(2023, 8, 1), *DELIVERY_DAYS]
        )
        return (
            self.key("A", 20),
            self.key("C", 8),
            self.choice(["CORRENTE", "CORRENTE", "", None]),
            balance,
            delivery_date,
        )

    def legacy_version(self) -> tuple:
        valid_from = datetime(
            self.randrange(2019, 2024), self.choice([1, 7]), 1
        ) + timedelta(self.choice([0, 0, 9, 30]))
        valid_to = self.either(
            0.15,
            [None],
            valid_from + timedelta(self.choice([-9, 0, 9, 21, 30, 181, 184])),
        )
        return (
            self.key("C", 60),
            *self.name_and_segment(),
            valid_from,
            valid_to,
            self.either(0.2, [True, False], valid_to is None),
        )

    def review(self, review_id: int, transaction: tuple) -> tuple:
        delay = self.choice(TIME_OFFSETS) + timedelta(
            microseconds=self.choice([0, 0, 1, -1])
        )
        return (
            review_id,
            transaction[1] or "T?",
            (transaction[4] or BASE_TIMESTAMPS[0]) + delay,
            self.choice([True, False, None]),
        )

    def csv_line(self) -> str:
        out_of_range_times = [
            "31/02/2024 10:00:00",
            "29/02/2024 24:00:00",
            "05/03/2024 10:00:60",
        ]
        edge_case_times = [*out_of_range_times, "1/02/2024 10:00:00", "2024-03-05"]
        amounts = [
            "1.500,00",
            "-0,00",
            "-3,10",
            "12.50",
            "15.00,00",
            "1,5",
            "999.999.999.999,99",
            "1234567890123,00",
        ]
        fields = [
            self.either(0.1, ["", '""', "#1", " T1"], f"T{self.randrange(200)}"),
            self.choice(["C1", "", '"C;2"', "NULL"]),
            "A1",
            self.either(
                0.3,
                [*edge_case_times, "", "10/03/2024 02:30:00 "],
                f"{self.time():%d/%m/%Y %H:%M:%S}",
            ),
            self.either(0.5, [*amounts, "", " 1,00", "١,00", '"7,00"'], "250,00"),
            "CREDITO",
            self.choice([" APP ", "APP"]),
            self.choice(
                [
                    "",
                    " ",
                    '"say ""hi""; twice"',
                    "back\\slash\t",
                    '"ends\\"',
                    '""""',
                    "ç" * 5000,
                ]
            ),
        ]
        edge_case_lines = [
            ";".join(fields[:5]),
            ";".join([*fields, ""]),
            ";" * 7,
            "\t",
            "",
            "   ",
            HEADER,
            "id_transacao",
        ]
        return self.either(0.2, edge_case_lines, ";".join(fields))

    def json_line(self) -> str:
        timestamp = f"{self.time():%Y-%m-%dT%H:%M:%S}"
        edge_case_times = [
            "2024-02-30T10:00:00Z",
            timestamp,
            f"{timestamp}.5Z",
            f"{timestamp}+0530",
            f"{timestamp}-00:30",
            f"{timestamp}+05:45",
        ]
        fields = {
            "id_transacao": self.either(0.1, [None, ""], f"T{self.randrange(200)}"),
            "id_cliente": self.key("C", 5),
            "id_conta": "A1",
            "data_transacao": self.either(
                0.3, edge_case_times, timestamp + self.choice(["Z", "-03:00"])
            ),
            "valor_transacao": self.either(
                0.5,
                [None, "12.5", "NaN", "", True, [1], -1, 7, 1e12, 1.005, 1e-5],
                19.9,
            ),
            "tipo_transacao": 'CRÉ"DITO\\',
            "canal_transacao": " APP",
            "dispositivo": self.choice(
                [None, {}, {"id": "d1", "sistema": "\U0001f4f1", "extra": 1}]
            ),
            "etiquetas": self.choice([None, [], ["a", None, "ç"]]),
            self.choice(["tentativa", "a.b", "é", "ID_CLIENTE"]): self.choice(
                [1, 1.5, False, None, "1", {}, []]
            ),
        }
        sampled_fields = dict(
            self.sample(list(fields.items()), self.choice([10, 10, 10, 9, 0]))
        )
        line = json.dumps(sampled_fields, ensure_ascii=self.random() < 0.5)
        edge_case_lines = [
            "",
            "  ",
            "null",
            "7",
            '"text"',
            "[]",
            f"[{line}]",
            line[:-1],
            f"{line} x",
            line * 2,
            f" {line} ",
        ]
        return self.either(0.25, edge_case_lines, line)
