"""Generate synthetic test tables that combine every kind of data quality issue."""

import json
import random
from datetime import datetime, timedelta

from cartlake.schemas import FEED_ANCESTORS, PRODUCT_MEASURES, SHOP_TABLES
from tests.support import DAY, DAY_AFTER, DAY_BEFORE, MONTH_BEFORE

LOAD_DATES = (MONTH_BEFORE, DAY_BEFORE, DAY, DAY_AFTER)

EDGE_CASE_STRINGS = [
    "plain",
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "01037",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#hash",
    "ação",
    "🏠",
    "\uffff",
    "x" * 3000,
]
BAD_AMOUNTS = [
    None,
    "",
    "n/d",
    "41,90",
    "$ 41.90",
    " 7.5 ",
    "0",
    "-3.10",
    "0.004999",
    "1.005",
]
BAD_TIMES = [None, "", "0000-00-00 00:00:00", "2025-02-30 10:00:00", "31/03/2025 12:06"]
MALFORMED_JSON = [
    None,
    "",
    " \t",
    "<html>",
    "null",
    "7",
    '"text"',
    '["pending",7]',
    "[null]",
    '[{"id":"1"},2]',
    '[[{"id":"1"}]]',
    '[{"id":"1"}',
    '{"id":"1","grupo":{"id":',
    '[{"id":"1"}] x',
    '[{"id":"1"}]]',
    '{"id":"1"}}',
    '{"id":"1"},{"id":"2"}',
    "[{'id':'1'}]",
    '[{"id":01}]',
    '["{}"]',
    "[]",
    "{}",
]


def generate_dirty_tables(seed):
    """Generate rows for every archive table across four largely overlapping loads."""
    generator = _RandomDataGenerator(seed)
    table_specs = {
        "shop_orders": (90, generator.order),
        "order_items": (240, generator.item),
        "order_payments": (90, generator.payment),
        "products": (40, generator.product),
        "sellers": (12, generator.seller),
        "customers": (90, generator.customer),
        "activity_lines": (40, lambda: {"json_line": generator.json_line()}),
    }
    tables = {
        name: generator.loads(count, make_row)
        for name, (count, make_row) in table_specs.items()
    }
    tables["activity_responses"] = [
        generator.response(response_id) for response_id in range(120)
    ]
    tables["csv_files"] = [generator.csv_file(file_id) for file_id in range(200)]
    return tables


class _RandomDataGenerator(random.Random):
    def loads(self, count, make_row):
        rows, snapshot = [], [make_row() for _ in range(count)]
        for load_date in LOAD_DATES:
            snapshot = [self.corrected(row, make_row()) for row in snapshot] + [
                make_row(),
                make_row(),
            ]
            for row in snapshot:
                rows += [{**row, "load_date": load_date}] * self.choices(
                    [0, 1, 2], [1, 8, 1]
                )[0]
        self.shuffle(rows)
        return rows

    def corrected(self, row, replacement):
        column = self.choice(list(row))
        return {**row, column: replacement[column]} if self.random() < 0.2 else row

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def key(self, prefix, cardinality):
        if self.random() < 1 / 3:
            return f"{prefix}-hot"
        edge_case_keys = [None, "", "🏠", "\uffff", f"{prefix}1"]
        return self.mostly(f"{prefix}{self.randrange(cardinality)}", edge_case_keys)

    def amount(self):
        return self.mostly(f"{self.lognormvariate(3, 1.5):.2f}", BAD_AMOUNTS)

    def time(self, base_time, offset_days=0):
        return self.mostly(
            f"{base_time + timedelta(days=offset_days):%Y-%m-%d %H:%M:%S}", BAD_TIMES
        )

    def moment(self):
        # In the test time zone, the second value falls in a DST gap and the third in another month.
        edge_cases = [
            datetime(2023, 12, 30),
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 5, 1, 0, 30),
        ]
        return self.mostly(
            datetime(2025, 5, 24) - timedelta(days=self.expovariate(1 / 90)), edge_cases
        )

    def state(self):
        return self.mostly(
            self.choice(["VQ", "VQ", "KL", "NA"]), [None, "", "vq", "VQ "]
        )

    def order(self):
        purchased_at = self.moment()
        return {
            "order_id": self.key("o", 60),
            "customer_id": self.key("c", 60),
            "order_status": self.mostly(
                "delivered", [None, "Delivered", "delivered ", "canceled"]
            ),
            "order_purchase_timestamp": self.time(purchased_at),
            "order_approved_at": self.time(purchased_at, self.uniform(-0.1, 1)),
            "order_delivered_carrier_date": self.time(
                purchased_at, self.uniform(-1, 6)
            ),
            "order_delivered_customer_date": self.time(
                purchased_at, self.uniform(-2, 20)
            ),
            "order_estimated_delivery_date": self.time(purchased_at, 10),
        }

    def item(self):
        return {
            "order_id": self.key("o", 60),
            "order_item_id": self.mostly(
                str(self.randint(1, 6)), [None, "", " 2 ", "1.5", "01"]
            ),
            "product_id": self.key("p", 25),
            "seller_id": self.key("s", 8),
            "shipping_limit_date": self.time(self.moment()),
            "price": self.amount(),
            "freight_value": self.amount(),
        }

    def payment(self):
        return {
            "order_id": self.key("o", 60),
            "payment_sequential": self.mostly("1", [None, "2"]),
            "payment_type": self.mostly("card", [None, "CARD", "transfer"]),
            "payment_installments": self.mostly(
                str(self.randint(1, 9)), [None, "0", "3x", " 2 "]
            ),
            "payment_value": self.amount(),
        }

    def product(self):
        category = self.mostly(
            self.choice(["toys", "ação"]), [None, "", " Ação", "TOYS"]
        )
        measures = {
            name: self.mostly(self.randint(1, 99), [None, 0])
            for name in PRODUCT_MEASURES
        }
        return {
            "product_id": self.key("p", 25),
            "product_category_name": category,
            **measures,
        }

    def address(self, prefix):
        return {
            f"{prefix}_zip_code_prefix": self.mostly(
                f"{self.randrange(20_000):05}", [None, "n/d"]
            ),
            f"{prefix}_city": self.choice([None, *EDGE_CASE_STRINGS]),
            f"{prefix}_state": self.state(),
        }

    def seller(self):
        return {"seller_id": self.key("s", 8), **self.address("seller")}

    def customer(self):
        ids = {
            "customer_id": self.key("c", 60),
            "customer_unique_id": self.key("u", 150),
        }
        return {**ids, **self.address("customer")}

    def record(self, ancestors=FEED_ANCESTORS):
        notes = [
            None,
            "note",
            "🏠",
            ["a", "é", "🏠\\"],
            {"k": [1, True]},
            False,
            "[no list",
        ]
        record = {
            "id": self.mostly(self.key("", 3 ** len(ancestors)), [40, "040", "40"]),
            "descricao": self.mostly("name", [None, "Name", "ação"]),
            "observacoes": self.choice(notes),
            "ID": "not the id",
        }
        if ancestors:
            record[ancestors[0]] = self.mostly(
                self.record(ancestors[1:]), [None, "", "x", 7, [{}]]
            )
        return dict(
            self.sample(list(record.items()), len(record) - self.choice([0, 0, 0, 1]))
        )

    def json(self, value):
        return json.dumps(value, ensure_ascii=self.random() < 0.5)

    def json_line(self):
        json_array = self.json([self.record(), self.record()])
        return self.mostly(
            self.json(self.record()), [*MALFORMED_JSON, json_array, json_array]
        )

    def response(self, response_id):
        load_date = self.choice(LOAD_DATES)
        status = 200
        body = self.json([self.record() for _ in range(self.randrange(4))])
        if load_date in (DAY_BEFORE, DAY_AFTER):
            status = self.mostly(status, [None, 399, 400, 503])
            body = self.choice([body, self.choice(MALFORMED_JSON)])
        return {
            "response_id": response_id,
            "fetched_at": datetime(2025, 5, 24, self.randrange(3)),
            "http_status": status,
            "response_body": body,
            "load_date": load_date,
        }

    def csv_file(self, file_id):
        table = self.choice(
            ["customers", "order_items", "order_items", "sellers", "unheard_of"]
        )
        header = SHOP_TABLES.get(table, SHOP_TABLES["sellers"]).columns
        drifted_headers = [
            header[1:],
            header[::-1],
            [*header, "Extra, too"],
            [header[1].upper(), *header],
        ]
        header = self.choice([header, header, *drifted_headers])
        value_factories = [self.csv_column(name) for name in header]
        records = [header]
        for _ in range(self.randrange(5)):
            values = [make_value() or "" for make_value in value_factories]
            records.append(self.mostly(values, [values[:-2], [*values, "more"], []]))
        line_end = self.choice(["\n", "\r\n"])
        text = line_end.join(
            ",".join(map(self.csv_field, record)) for record in records
        )
        text = (
            self.choice(["", "\ufeff", line_end]) + text + self.choice(["", line_end])
        )
        return {
            "file_id": file_id,
            "table_name": table,
            "file_name": f"{table}_{self.randrange(40)}.csv",
            "csv_text": self.mostly(text, [text, None, "", "\ufeff\n"]),
            "load_date": self.choice(LOAD_DATES),
        }

    def csv_column(self, name):
        numbers = [
            "7",
            "007",
            " -3 ",
            "+1",
            "2147483648",
            "9223372036854775808",
            "0.5",
            "-01",
        ]
        value_factories = {
            "price": self.amount,
            "freight_value": self.amount,
            "shipping_limit_date": lambda: self.time(self.moment()),
            "order_item_id": lambda: self.choice(numbers),
            "number": lambda: self.choice([*numbers, "1e5", ".5", "NaN", "1d"]),
            "text": lambda: self.choice(EDGE_CASE_STRINGS),
        }
        return value_factories.get(name) or self.choice(list(value_factories.values()))

    def csv_field(self, value):
        if any(char in value for char in ',"\r\n') or self.random() < 0.1:
            return '"' + value.replace('"', '""') + '"'
        return value
