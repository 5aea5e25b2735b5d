"""Test data builders. All names, email addresses and malformed values are synthetic."""

import csv
import io
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sluicebox.plans.feeds import FEEDS

# Each feed row holds the raw values followed by the landing timestamp.
FeedRows = dict[str, list[tuple]]

# CSV data lines for a dataset small enough to verify by hand, with at least one row per rule.
SMALL_SHOP = {
    "customers": [
        '1," Alice "," ALICE@Example.COM "," north ",2024-01-05',
        "2,Bob,bob@example.in,,2024-01-06",
        "3,Cy,cy@example.net,East,2024/01/07",
        "4,Di,di@example.org,west,2024-01-08",
        "5,Ed,,west,2024-01-09",
        "6,,flo@example.com,west,2024-01-10",
        ",Gus,gus@example.com,west,2024-01-11",
        "8,Hal,hal@example.com,south,2024-01-12",
        "8,Hal,hal@example.com,south,2024-01-12",
        "9,Ivy,ivy@example.com,south,2024-01-13",
        "009,Ivy,ivy.example.com,north,2024-02-13",
        '10,"  ",@.com,"  ",2024-01-14',
    ],
    "products": [
        '10," Laptop ",ELECTRONICS,1000',
        "11,Pen,,2.5",
        "12,Desk,Furniture,0",
        "13,Lamp,Furniture,-5",
        "14,Sofa,Furniture,",
        "15,,Furniture,20",
        ",Rug,Furniture,30",
        "16,Cup,Kitchen,4",
        "16,Cup,Kitchen,5",
        "17,Mat,Kitchen,NaN",
    ],
    "orders": [
        "100,2024-01-15,1,10,2,COMPLETED",
        '101,2024-2-1,2,11,4," in transit "',
        "102,2024-02-10,1,11,,",
        "103,2024-03-01,3,10,-1,cancelled",
        "104,,1,10,1,pending",
        "105,2024-03-02,1,10,1,pending",
        "105,2024-03-02,1,10,3,pending",
        "106,2024-03-03,99,10,1,pending",
        "107,2024-03-04,1,12,1,pending",
        "108,2024-03-05,99,99,1,pending",
        "109,2024-03-06,,10,1,pending",
        "110,2024-03-06,1,,1,pending",
        ",2024-03-07,1,10,1,pending",
    ],
    "payments": [
        '500,2024-01-15 10:00:00,2000,100,Success," card "',
        "501,2024-01-15 09:00:00,50,100,failed,card",
        '502,2024-02-01,10,101," SUCCESS ",cash',
        "503,2024-02-10 08:00:00,,102,,",
        "504,,5,101,success,cash",
        "505,2024-03-03 08:00:00,7,106,success,cash",
        "506,2024-03-04 08:00:00,8,100,success,cash",
        "506,2024-03-04 08:00:00,8,100,success,cash",
        "507,2024-03-05 08:00:00,9,,success,cash",
        ",2024-03-06 08:00:00,9,100,success,cash",
    ],
}


def land(folder: Path, file_name: str, **lines: list[str]) -> None:
    """Write a CSV file with the standard header for each feed in `lines`. Other feeds only get a directory."""
    for feed in FEEDS.values():
        (folder / feed.name).mkdir(parents=True, exist_ok=True)
        if feed.name in lines:
            text = "\n".join([",".join(feed.raw_columns), *lines[feed.name]])
            (folder / feed.name / file_name).write_text(text + "\n", encoding="utf-8")


def write_feed(path: Path, feed_name: str, rows: list[tuple]) -> None:
    """Write feed rows as Parquet, deriving each row's `file_name` from its landing date."""
    columns = FEEDS[feed_name].raw_columns
    schema = pa.schema(
        [
            *((name, pa.string()) for name in [*columns, "file_name"]),
            ("landed_at", pa.timestamp("us")),
        ]
    )
    records = [
        dict(zip(schema.names, (*values, f"{landed_at:%Y%m%d}.csv", landed_at)))
        for *values, landed_at in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_archive(folder: Path, feeds: FeedRows) -> str:
    """Archive the rows both as feed tables and as lines of monthly CSV files with schema drift."""
    files = defaultdict(list)
    for name in FEEDS:
        write_feed(folder / f"{name}_feed.parquet", name, feeds.get(name, []))
        for *values, landed_at in feeds.get(name, []):
            files[name, datetime(landed_at.year, landed_at.month, 1)].append(values)

    lines = [
        {
            "file_path": f"{name}/{landed_at:%Y %m}+.csv",
            "line_no": line_no,
            "line_text": text,
            "landed_at": landed_at,
        }
        for (name, landed_at), rows in files.items()
        for line_no, text in enumerate(
            _lines_with_schema_drift(FEEDS[name].raw_columns, rows, landed_at.month),
            start=1,
        )
    ]
    column_types = {
        "file_path": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "landed_at": pa.timestamp("us"),
    }
    pq.write_table(
        pa.Table.from_pylist(lines, pa.schema(column_types)),
        folder / "landing_lines.parquet",
    )
    users = [
        "auditor@staff.example.com",
        "auditor@staff.example.com",
        None,
        "Analyst@staff.example.com",
    ]
    pq.write_table(
        pa.table({"email": pa.array(users if feeds else [], pa.string())}),
        folder / "access_list.parquet",
    )
    return str(folder)


def _lines_with_schema_drift(
    header: list[str], rows: list[list], month: int
) -> list[str]:
    records = [header, *rows]
    if month % 2:
        records = [
            [name.upper() for name in reversed(header)],
            *(row[::-1] for row in rows),
        ]
    if month in (2, 5):
        records = [
            [*records[0], " Promo.Code"],
            *([*row, f'"{len(rows) % 3}",off'] for row in records[1:]),
        ]
    if month == 12:
        records = [record[:-1] for record in records]
    records += [records[-1][:2], [*records[1], "surplus"], [], records[0]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return ["  ", *buffer.getvalue().split("\n")]


def generate_dirty_feeds(seed: int = 7) -> FeedRows:
    """Generate a few thousand rows of dirty data, skewed so that one hot key fills a third of each ID column."""
    rng = random.Random(seed)
    start_date = date(2024, 10, 1)

    def maybe_corrupt(value: object, *dirty_values: str) -> str | None:
        return rng.choice([None, *dirty_values]) if rng.random() < 0.06 else str(value)

    def generate_skewed_id(default_key: int, hot_key: int) -> str | None:
        key = hot_key if rng.random() < 1 / 3 else default_key
        return maybe_corrupt(
            key, f"00{key}", f" {key}\t", f"+{key}", f"{key}.0", "TBD", "9" * 20, " "
        )

    def generate_primary_key(row_id: int) -> str | None:
        return generate_skewed_id(
            row_id if rng.random() < 0.95 else rng.randrange(2, row_id + 1), hot_key=0
        )

    def generate_text(*words: str) -> str | None:
        word = rng.choice(words)
        return maybe_corrupt(
            word,
            word.upper(),
            f"  {word} ",
            f"\t{word}",
            f"{word}\N{NO-BREAK SPACE}",
            " ",
        )

    def generate_date() -> date:
        return start_date + timedelta(days=rng.randrange(270))

    def generate_landing_time() -> datetime:
        return datetime.combine(
            rng.choice([start_date, generate_date(), generate_date()]),
            datetime.min.time(),
        )

    def generate_timestamp() -> str | None:
        timestamp = f"{rng.choice([start_date, generate_date()])} 23:{rng.randrange(0, 60, 5):02d}:00"
        return maybe_corrupt(
            timestamp,
            timestamp[:10],
            f"{timestamp}.25",
            timestamp.replace(" ", "T") + "-05:30",
            "05/01/2024 10:00:00",
        )

    def generate_customer(row_id: int) -> tuple:
        email = maybe_corrupt(
            f"User{rng.randrange(500)}@Example.com ",
            "a@b@example.in",
            "x@example.org",
            "nobody",
        )
        name = generate_text("Zoë", 'Li "Jo", Jr', "Борис")
        region = generate_text("north", "Côte", "south")
        return (
            generate_primary_key(row_id),
            name,
            email,
            region,
            maybe_corrupt(generate_date(), "2024-1-5", "2024-02-30"),
            generate_landing_time(),
        )

    def generate_product(row_id: int) -> tuple:
        price = maybe_corrupt(
            rng.choice([2.5, 10, 99.99]), "0", "-1", "NaN", "1299e-2", "$5"
        )
        return (
            generate_primary_key(row_id),
            generate_text("red mug", "oak desk", ""),
            generate_text("home", "toys", "Unknown"),
            price,
            generate_landing_time(),
        )

    def generate_order(row_id: int) -> tuple:
        order_date = maybe_corrupt(
            generate_date(), "2025-1-5", "2024/01/05", "1970-01-01", "2099-12-31T10:00"
        )
        foreign_keys = generate_skewed_id(
            rng.randrange(1200), hot_key=1
        ), generate_skewed_id(rng.randrange(60), hot_key=1)
        quantity = maybe_corrupt(rng.randrange(1, 4), "0.5", "-1", "NaN", "3 pcs")
        return (
            generate_primary_key(row_id),
            order_date,
            *foreign_keys,
            quantity,
            generate_text("in transit", "on-HOLD"),
            generate_landing_time(),
        )

    def generate_payment(row_id: int) -> tuple:
        amount = maybe_corrupt(
            rng.choice([10, 10, 19.99, 25]), "-10", "0", "NaN", "199900", "12,99"
        )
        status_and_method = generate_text(
            "Success", "Success", "Failed", "Pending"
        ), generate_text("Card", "Chèque")
        return (
            generate_primary_key(row_id),
            generate_timestamp(),
            amount,
            generate_skewed_id(rng.randrange(3000), hot_key=1),
            *status_and_method,
            generate_landing_time(),
        )

    start_time = datetime(2024, 10, 1)
    feeds = {
        "customers": [
            ("1", "Walk-in", "shop@example.com", None, None, start_time),
            *map(generate_customer, range(2, 1200)),
        ],
        "products": [
            ("1", "bag", "home", "0.1", start_time),
            *map(generate_product, range(2, 60)),
        ],
        "orders": [
            ("1", "2024-10-01", "1", "1", "2", "standing", start_time),
            *map(generate_order, range(2, 3000)),
        ],
        "payments": list(map(generate_payment, range(2, 3000))),
    }
    return {name: rows + rows[5::40] for name, rows in feeds.items()}


def generate_patterned_feeds(seed: int = 1) -> FeedRows:
    """Generate the dirty feeds plus rows with patterns for the models to learn.

    The noun in a product name determines its category, each customer prefers one category,
    order volume peaks on weekends, and payments fail more often at night.
    """
    rng = random.Random(seed)
    nouns = {
        "kitchen": "pan",
        "garden": "rake",
        "office": "pen",
        "sport": "ball",
        "music": "drum",
    }
    products_by_category = {
        category: range(10_000 + 100 * index, 10_040 + 100 * index)
        for index, category in enumerate(nouns)
    }
    preferred_categories = {
        customer_id: rng.choice(list(nouns)) for customer_id in range(10_000, 11_000)
    }
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(181)]
    weighted_days = days + 3 * [day for day in days if day.weekday() >= 5]

    feeds = generate_dirty_feeds()

    def add_row(feed: str, *values: object) -> None:
        feeds[feed].append((*map(str, values), datetime(2025, 7, 1)))

    for row_id in preferred_categories:
        add_row(
            "customers", row_id, "Sam", f"sam{row_id}@example.com", "east", "2024-06-01"
        )
    for category, product_ids in products_by_category.items():
        for row_id in product_ids:
            add_row(
                "products",
                row_id,
                f"{rng.choice(['big', 'red'])} {nouns[category]} x{row_id}",
                category,
                10,
            )
    for row_id in range(10_000, 16_000):
        customer_id, day, hour = (
            rng.choice(list(preferred_categories)),
            rng.choice(weighted_days),
            rng.randrange(24),
        )
        product_id = products_by_category[preferred_categories[customer_id]][
            int(40 * rng.random() ** 2)
        ]
        status = "Failed" if rng.random() < (0.6 if hour < 6 else 0.1) else "Success"
        add_row("orders", row_id, day, customer_id, product_id, 1, "Completed")
        add_row(
            "payments",
            row_id,
            f"{day} {hour:02d}:00:00",
            10,
            row_id,
            status,
            "Card" if day.month < 6 else "Wallet",
        )
    return feeds
