"""Builders for small marketplace test datasets in Parquet. All data is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelscope.sources.schemas import MONEY, ORDER_COLUMNS, SOURCES, TABLES, TIME

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(12, 2),
}

DAY = 86400


def at(text):
    """Parse an ISO timestamp string; return other values, including None, unchanged."""
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def write_rows(path, table, rows):
    """Write tuples in a source table's column order as one Parquet file."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def format_csv_line(fields):
    """Format fields as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_order_row(
    order_id,
    customer="home",
    status="delivered",
    purchase="2017-03-01",
    approval="2017-03-02",
    carrier="2017-03-04",
    arrival="2017-03-09",
    estimate="2017-03-20",
):
    """Build an eight-column order row, defaulting to a valid order delivered on time."""
    return (
        order_id,
        customer,
        status,
        *map(at, (purchase, approval, carrier, arrival, estimate)),
    )


class MarketplaceBuilder:
    """Test data builder seeded with product 'rug', seller 'depot' and customer 'home'.

    The seller and customer are 556 km apart.
    """

    def __init__(self):
        self.rows = {table: [] for table in TABLES}
        self.add("geolocation", "00001", 0.0, 0.0, "westport", "WE")
        self.add("geolocation", "00002", 0.0, 5.0, "eastham", "EA")
        self.add("sellers", "depot", "00001", "westport", "WE")
        self.add("customers", "home", "ann", "00002", "eastham", "EA")
        self.add("products", "rug", "tapete", 900)
        self.add("category_translation", "tapete", "rugs")

    def add(self, table, *values):
        self.rows[table].append(values)

    def order(self, order_id, prices=(10,), scores=(), **fields):
        self.add("market_orders", *make_order_row(order_id, **fields))
        for price in prices:
            self.item(order_id, price)
        for score in scores:
            self.review(order_id, score)

    def item(self, order_id, price, freight=0, seller="depot", product="rug"):
        order_item_id = 1 + sum(row[0] == order_id for row in self.rows["order_items"])
        amounts = Decimal(str(price)), Decimal(str(freight))
        self.add(
            "order_items", order_id, order_item_id, product, seller, None, *amounts
        )

    def review(self, order_id, score, comment=None):
        self.add("order_reviews", f"review-{order_id}", order_id, score, comment, None)

    def update(self, order_id, changed_at, **fields):
        """Append an order update to the change feed and return its row."""
        update_id = len(self.rows["order_updates"]) + 1
        timestamps = at(changed_at), at(changed_at)
        self.add(
            "order_updates", update_id, *make_order_row(order_id, **fields), *timestamps
        )
        return self.rows["order_updates"][-1]

    def write(self, folder, leave_out=None):
        for table, rows in self.rows.items():
            if table != leave_out:
                write_rows(Path(folder) / f"{table}.parquet", table, rows)
        return str(folder)


def make_empty_marketplace():
    """Build a marketplace in which every table is empty."""
    shop = MarketplaceBuilder()
    shop.rows = {table: [] for table in TABLES}
    return shop


def make_edge_case_marketplace(seed=7, num_orders=400):
    """Build a marketplace with ties, boundary values, nulls, duplicates and orphaned keys."""
    rng = random.Random(seed)
    shop = MarketplaceBuilder()
    addresses = _add_edge_case_locations(shop, rng)
    shop.add("category_translation", "capacho", "rugs")
    shop.add("category_translation", "vaso", "Vases")
    shop.add("category_translation", "lampa", "lamps")
    for i, category in enumerate(
        ["tapete", "capacho", "vaso", "lampa", "novo", None] * 2
    ):
        shop.add("products", f"p{i}", category, None)
    for i in range(20):
        shop.add("sellers", f"s{i}", *rng.choice(addresses))
    for i in range(num_orders):
        customer_unique_id = f"u{rng.choice([0, i, i, rng.randrange(num_orders // 4)])}"
        shop.add("customers", f"c{i}", customer_unique_id, *rng.choice(addresses))
        _add_edge_case_order(shop, rng, f"o{i}", f"c{rng.choice([i] * 12 + [0, -1])}")
    _add_corrupted_exports(shop, rng)
    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop


def _add_edge_case_locations(shop, rng):
    states = [f"S{letter}" for letter in "ABCDEFGHIJKL"]
    cities = ["lume", "Lume", "lume ", "lúme", "", "tarn, upper", "orvo"]
    addresses = [
        ("99999", "nowhere", "XX"),
        (None, None, None),
        ("00010", "lume", None),
    ]
    for zip_prefix in range(10, 34):
        address = (
            f"{zip_prefix:05d}",
            rng.choice(cities),
            states[zip_prefix % len(states)],
        )
        addresses.append(address)
        lat = rng.uniform(-16, 0)
        lng = rng.uniform(-60, -42)
        for _ in range(rng.randint(1, 4)):
            point = lat + rng.choice([0, 0, 0.25]), lng + rng.choice([0, 0, 0.5])
            shop.add("geolocation", address[0], *point, *address[1:])
    shop.add("geolocation", "00010", float("nan"), -50.0, None, None)
    shop.add("geolocation", "00040", None, float("nan"), "mist", "SM")
    shop.add("geolocation", "00041", 3.0, None, "half", "SN")
    shop.add("geolocation", "00042", 8.0, 129.0, "antipode", "SA")
    return addresses + [
        ("00040", "mist", "SM"),
        ("00041", "half", "SN"),
        ("00042", "orvo", "SA"),
    ]


def _make_edge_case_order_row(rng, order_id, customer):
    boundaries = [
        "2016-12-31 23:59:59",
        "2017-01-01",
        "2018-06-30 23:59:59",
        "2018-07-01",
    ]
    boundaries += ["2017-10-15 00:30:00", "2016-09-30"]
    random_ts = datetime(2017, 1, 1) + timedelta(hours=6 * rng.randrange(2150))
    purchase = at(rng.choice(boundaries)) if rng.random() < 0.15 else random_ts
    # When days are rounded to four decimals, 108 seconds is an exact tie and 4 seconds becomes 0.
    transit_secs = [
        0,
        4,
        -108,
        108,
        10 * DAY,
        30 * DAY - 1,
        30 * DAY,
        100 * DAY,
        100 * DAY + 1,
    ]
    transit_secs += [rng.randrange(45 * DAY) for _ in range(14)]
    approval = purchase + timedelta(seconds=rng.choice([0, 0, 0, 3599, -3601, DAY]))
    carrier = approval + timedelta(
        seconds=rng.choice([0, 0, 0, -1, 324, DAY, 2 * DAY, 5 * DAY])
    )
    arrival = carrier + timedelta(seconds=rng.choice(transit_secs))
    estimate = at(f"{purchase:%Y-%m-%d}") + timedelta(
        days=rng.choice([0, 10, 11, 30, 31, 45])
    )
    milestones = [
        None if rng.random() < 0.06 else ts for ts in (approval, carrier, arrival)
    ]
    status = rng.choice(
        ["delivered"] * 12 + ["canceled", "canceled", "shipped", "Delivered"]
    )
    return (order_id, customer, status, purchase, *milestones, estimate)


def _add_edge_case_order(shop, rng, order_id, customer):
    row = _make_edge_case_order_row(rng, order_id, customer)
    if rng.random() < 0.96:
        shop.add("market_orders", *row)
    for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 9])):
        seller = f"s{rng.choice([0, rng.randrange(21)])}"
        product = f"p{rng.randrange(13)}"
        shop.item(
            order_id,
            rng.choice([5, 10, 10, 19.95]),
            rng.choice([0, 5]),
            seller,
            product,
        )
    comments = [None, " padded ", 'say "no",\r\nnever\\', "two\nlines 📦", "NaN"]
    for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 4])):
        shop.review(
            order_id, rng.choice([1, 1, 2, 3, 4, 5, 5, 5]), rng.choice(comments)
        )
    for _ in range(rng.choice([0, 1, 1, 3])):
        shop.add(
            "order_payments", order_id, 1, None, rng.choice([None, Decimal("12.50")])
        )
    for _ in range(rng.choice([0, 0, 1, 2, 5])):
        updated_row = rng.choice(
            [
                row,
                _make_edge_case_order_row(rng, order_id, rng.choice([customer, "c1"])),
            ]
        )
        changed_at = row[3] + timedelta(days=rng.choice([1, 2, 2, 40]))
        update = (len(shop.rows["order_updates"]), *updated_row, changed_at, changed_at)
        shop.rows["order_updates"] += [update] * rng.choice([1, 1, 1, 2])


def _add_corrupted_exports(shop, rng):
    """Add the source rows as raw CSV records, deliberately corrupting some fields and records."""
    bad_values = [
        "",
        " ",
        "NaN",
        "?",
        "1,5",
        "31/12/2017",
        "2017-02-30",
        "0000-00-00 00:00:00",
    ]
    for source, columns in SOURCES.items():
        header = rng.sample([*columns, "export_note"], len(columns) + 1)
        for row in shop.rows[source] + rng.choices(shop.rows[source], k=5):
            fields = {"export_note": 'see "note", below'}
            for (name, dtype), value in zip(columns.items(), row):
                text = "" if value is None else str(value).replace("nan", "NaN")
                if name.endswith("zip_code_prefix"):
                    text = rng.choice([text, text.lstrip("0")])
                elif rng.random() < 0.02:
                    text = (
                        ""
                        if dtype == "string"
                        else rng.choice([*bad_values, f" {text[:10]} "])
                    )
                fields[name] = text
            record = [fields[name] for name in header] + ["surplus"]
            field_count = len(header) + rng.choice([0] * 60 + [-1, 1])
            record_id = len(shop.rows["csv_records"])
            shop.add(
                "csv_records",
                record_id,
                source,
                ",".join(header),
                format_csv_line(record[:field_count]),
            )
    shop.add("csv_records", -1, "weather", ",".join(ORDER_COLUMNS), "not,a,source")
    shop.add("csv_records", -2, "sellers", ",".join(SOURCES["sellers"]), "")
