"""Small test datasets. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import re
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from shipstop.date_window import DateWindow
from shipstop.schemas import REPORT_HEADERS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
}

MARCH = DateWindow.parse("2021-03-01", "2021-03-31")
SPECIAL_CHARS_NAME = 'Mug, "café"\nlarge'


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark DDL schema string."""
    fields = [
        re.fullmatch(r"`?(.+?)`? (\S+)", field).groups() for field in schema.split(", ")
    ]
    columns = list(zip(*records)) or [[]] * len(fields)
    arrays = [
        pa.array(column, _ARROW_TYPES[dtype])
        for column, (_, dtype) in zip(columns, fields)
    ]
    return pa.table(arrays, [name for name, _ in fields])


def add_file(data_dir: Path, table: str, records) -> None:
    """Append the records to a table in ``data_dir`` as a new Parquet file."""
    Path(data_dir, f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    file_path = Path(data_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    pq.write_table(arrow_table(TABLE_SCHEMAS[table], records), file_path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir``; any missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return one order per reconciliation rule for ``MARCH``; the item name identifies the rule."""
    midday = "'10/03/2021 12:00:00'"
    report = [
        ("1001", "'05/03/2021 09:07:00'", "Plain match", "A"),
        ("1002", "'01/03/2021 00:00:00'", "Start bound", "A"),
        ("1003", "'31/03/2021 00:00:00'", "End bound", "A"),
        ("1004", "'31/03/2021 00:00:01'", "Past end midnight", "A"),
        ("1005", "'28/02/2021 23:59:59'", "Before start", "A"),
        ("1006", midday, "Created before window", "A"),
        ("1007", midday, "Live order", "A"),
        ("1008", midday, "Order without items", "A"),
        ("1009", midday, "Duplicate key", "A"),
        ("1009", midday, "Duplicate key", "A"),
        ("001010", midday, "Leading zeros", "007"),
        ("1011", midday, "Null SKU", None),
        ("1012", midday, "SKU case differs", "a"),
        ("1013", "'5/3/2021 9:07:00'", SPECIAL_CHARS_NAME, "NA"),
        ("1014", midday, "Status case differs", "A"),
        ("1015", None, "Null date", "A"),
        ("1016", midday, "Unknown order", "A"),
    ]
    order_numbers = {10: "001010"}
    created_at = {
        2: "2021-03-01 00:00:00",
        3: "2021-03-31 23:59:59",
        6: "2021-02-28 23:59:59",
    }
    statuses = {1: "canceled", 7: "processing", 8: "canceled", 14: "Closed"}
    orders = [
        (
            order_id,
            order_numbers.get(order_id, str(1000 + order_id)),
            at(created_at.get(order_id, "2021-03-02 10:00:00")),
            statuses.get(order_id, "closed"),
            None,
            1,
            None,
        )
        for order_id in [*range(1, 16), 17]
    ]
    items = [(order_id, "A", "1") for order_id in (1, 4, 5, 6, 7, 9, 12, 14, 15, 17)]
    items += [(1, "B", "5"), (2, "A", "2"), (3, "A", "3"), (9, "A", "2")]
    items += [(10, "007", "4"), (11, None, "1"), (13, "NA", "2.9")]
    return {
        "open_report": report,
        "sales_order": orders,
        "sales_order_item": [
            (order_id, sku, Decimal(qty)) for order_id, sku, qty in items
        ],
    }


def messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables from small pools of edge-case values to force all kinds of collision."""
    generator = _MessyDataGenerator(seed)
    orders = [generator.order(entity_id) for entity_id in range(1, 121)]
    return {
        "open_report": [generator.line() for _ in range(450)] + [generator.line()] * 5,
        "report_responses": generator.responses(),
        "sales_order": orders,
        "sales_order_item": [generator.item() for _ in range(500)],
        "sales_order_copy": [
            generator.choice(
                [order, generator.order(order[0]), generator.order(order[0] + 500)]
            )[:5]
            for order in orders
        ],
        "order_changes": generator.changes(),
        "run_requests": generator.requests(),
    }


class _MessyDataGenerator(Random):
    NUMBERS = [
        None,
        "",
        " ",
        "7",
        "007",
        "7.0",
        " 7",
        "mp-1",
        "MP-1",
        "0",
        "00",
        "#1",
    ] + [f"10{number}" for number in range(20)]
    SKUS = [
        None,
        "",
        "NA",
        "NULL",
        "42",
        "0042",
        "42.0",
        "AB-1",
        "ab-1",
        "AB-1 ",
        "AB-2",
        "AB-12",
    ]
    SKUS += [
        "CL-",
        "HM-5",
        "HM-50",
        "é",
        "É",
        "e\u0301",
        "\U0001f381",
        "\uff21",
        'A"B',
        "A,B",
    ]
    NAMES = [
        None,
        "",
        "  ",
        " Mug ",
        "Mug",
        "mug",
        SPECIAL_CHARS_NAME,
        "back\\slash\\",
        "two\r\nlines",
    ]
    STATUSES = ["canceled", "closed", "processing"] * 3
    STATUSES += [
        "pending",
        "holded",
        "complete",
        "Closed",
        "closed ",
        "cancelled",
        "",
        None,
    ]
    QUANTITIES = [None, "1", "1", "2", "2.9", "0", "0.5", "-0.5", "-3", "99999999"]
    # Window bounds, a DST gap, a DST overlap, and timestamps exactly 7 and 30 days apart.
    TIMES = [
        "2021-01-01 00:00:00",
        "2021-01-31 23:59:59",
        "2021-02-01 00:00:00",
        "2021-03-21 01:30:00",
        "2021-03-28 01:30:00",
        "2021-04-01 00:00:00",
        "2021-04-27 01:30:00",
        "2021-05-10 12:00:00",
        "2021-05-31 00:00:00",
        "2021-06-14 06:00:00",
        "2021-06-30 00:00:00",
        "2021-06-30 00:00:01",
        "2021-07-15 23:00:00",
        "2021-10-31 01:30:00",
    ]
    ODD_DUE_TEXTS = [
        None,
        "",
        "soon",
        "2021-3-4",
        "01/03/2021 00:00:00",
        "'31/02/2021 00:00:00'",
        "'01/03/2021 24:00:00'",
        "'01/03/2021 10:00:60'",
        "'01/03/2021 10:00:00'\n",
        "'1/1/1900 0:0:0'",
        "'31/12/2099 00:00:00'",
    ]

    def time(self) -> datetime:
        return at(self.choice(self.TIMES))

    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def line(self) -> tuple:
        ts = self.time()
        padded = ts.strftime("'%d/%m/%Y %H:%M:%S'")
        unpadded = f"'{ts.day}/{ts.month}/{ts.year} {ts.hour}:{ts.minute}:{ts.second}'"
        due_text = self.choice(
            [padded] * 4 + [unpadded, self.choice(self.ODD_DUE_TEXTS)]
        )
        sku = self.choice(self.SKUS)
        name = self.choice(self.NAMES) if self.random() < 0.1 else f"Name of {sku}"
        return self.choice(self.NUMBERS), due_text, name, sku

    def order(self, entity_id: int) -> tuple:
        return (
            entity_id,
            self.choice(self.NUMBERS[:-3] + [f"only-{entity_id}"] * 5),
            self.maybe(self.time()),
            self.choice(self.STATUSES),
            self.maybe(
                self.time() + timedelta(microseconds=self.choice([0, 0, 600_000]))
            ),
            self.maybe(self.randint(1, 3)),
            self.maybe(
                self.choice([entity_id - 1] * 5 + [entity_id, self.randint(1, 130)]),
                0.8,
            ),
        )

    def item(self) -> tuple:
        quantity = self.choice(self.QUANTITIES)
        order_id = self.maybe(self.randint(3, 125), 0.97)
        return (
            order_id,
            self.choice(self.SKUS + ["NA"] * 8),
            quantity and Decimal(quantity),
        )

    def changes(self) -> list[tuple]:
        events = []
        for change_id in self.sample(range(1000), 300):
            op = self.choice(["insert", "update", "update", "delete", "Delete"])
            changed_at = self.time()
            delay = timedelta(
                seconds=self.choice([-1.5, 0, 3600, 3600.9, 3601, 4_000_000])
            )
            _, number, created_at, status, *_ = self.order(0)
            entity_id = self.choice([5, self.randint(90, 125), self.randint(90, 125)])
            event = (
                change_id,
                op,
                changed_at,
                changed_at + delay,
                entity_id,
                number,
                created_at,
                status,
            )
            events += [event] * self.choice([1, 1, 1, 2, 3])
        self.shuffle(events)
        return events

    def responses(self) -> list[tuple]:
        line_pool = [self.line() for _ in range(40)]
        responses = []
        for site in range(1, 6):
            for pulled_at in map(at, self.sample(self.TIMES, 1 if site == 5 else 7)):
                num_pages = self.choice([0, 1, 2, 3, 3]) + (site == 5) * 50
                page_size = self.choice([0, 5])
                total = self.maybe(self.randint(0, 12))
                for page in [
                    *range(1, min(num_pages, 3) + 1),
                    *self.choices(range(5), k=2),
                ]:
                    code = self.choice([0] * 10 + [-1, None])
                    body = (
                        self.maybe(self.document(line_pool), 0.95)
                        if code == 0
                        else "Busy,a,b,c"
                    )
                    requested_pages = self.choice([num_pages] * 5 + [num_pages - 1])
                    responses.append(
                        (
                            site,
                            pulled_at,
                            page,
                            page_size,
                            requested_pages,
                            code,
                            total,
                            body,
                        )
                    )
        self.shuffle(responses)
        ids = self.sample(range(1000), len(responses))
        return [
            (response_id, *response) for response_id, response in zip(ids, responses)
        ]

    def document(self, line_pool: list[tuple]) -> str:
        records = self.choices(line_pool, k=self.choice([0, 3, 8, 20]))
        records += self.choices(
            [(), ("a", "b", "c"), tuple("abcde"), (None,) * 4, (" ",)], k=2
        )
        self.shuffle(records)
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        header = self.choice([*REPORT_HEADERS, REPORT_HEADERS[0][::-1]])
        buffer.write(
            self.choice(["", "", "\ufeff", line_end]) + ",".join(header) + line_end
        )
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        trailing_records = [
            "",
            "",
            '7,x,12" tray,NA',
            '7,x,y,"cut short',
            '7,x,y,z,"cut\nshort',
        ]
        return buffer.getvalue() + self.choice(trailing_records)

    def requests(self) -> list[tuple]:
        windows = [
            ("2021-02-01", "2021-06-30"),
            ("2021-2-1", "2021-6-30"),
            ("2021-03-21", "2021-03-28"),
            ("2021-05-31", "2021-05-31"),
            ("2021-07-01", "2021-12-31"),
            ("2021-06-30", "2021-02-01"),
            ("2021-05-10", "2021-05-10"),
            ("1500-01-01", "1900-01-01"),
            ("2021-02-30", "2021-03-01"),
            ("2021-03-01\n", "2021-03-02"),
            (" 2021-03-01", "2021-03-02 00:00:00"),
            ("", None),
        ]
        windows += windows[:3]
        return [(run_id, *window, self.time()) for run_id, window in enumerate(windows)]
