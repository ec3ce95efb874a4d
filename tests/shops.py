"""Small retail test datasets. All names, numbers and secrets are fake, and many values are deliberately malformed."""

import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, REGIONS

LOADED_AT = datetime(2025, 1, 1)
HOT_MOBILE = "9000000000"
NBSP = "\N{NO-BREAK SPACE}"


def make_customer_row(
    number: int, mobile: str, region: str = "North", name: str = "Asha Rao"
) -> tuple:
    return f"CUST-{number:03d}", name, mobile, region, LOADED_AT, LOADED_AT


def make_order_row(
    number: int, mobile: str, timestamp: datetime, amount: float, sku: str = "SKU-1"
) -> tuple:
    return (
        f"ORD-{number:04d}",
        mobile,
        timestamp,
        sku,
        1 + number % 3,
        amount,
        LOADED_AT,
        LOADED_AT,
    )


def make_customer_csv(*records: tuple, delimiter: str = ",") -> str:
    quoted = [
        ['"' + (cell or "").replace('"', '""') + '"' for cell in record]
        for record in records
    ]
    return "".join(delimiter.join(row) + "\n" for row in [CUSTOMER_FIELDS, *quoted])


def make_order_xml(*records: tuple) -> str:
    def format_order(record: tuple) -> str:
        fields = [
            f"<{name}>{escape(text)}</{name}>"
            for name, text in zip(ORDER_FIELDS, record)
            if text is not None
        ]
        return f"<order>{''.join(fields)}</order>"

    return f"<orders>{''.join(map(format_order, records))}</orders>"


def make_single_buyer_dataset() -> dict[str, list[tuple]]:
    """Build a dataset with one customer, region and month, and two orders with the same amount and timestamp."""
    timestamp = datetime(2025, 3, 10, 12)
    day = date(2025, 9, 11)
    order = ("ORD-1", HOT_MOBILE, "2025-09-10", "SKU-1", "1", "100.10")
    return {
        "stored_customers": [make_customer_row(1, HOT_MOBILE)],
        "stored_orders": [
            make_order_row(number, HOT_MOBILE, timestamp, 100.1) for number in (1, 2)
        ],
        "customer_feed": [
            (1, day, "c.csv", "CUST-001", "asha rao", HOT_MOBILE, "North")
        ],
        "order_feed": [(number, day, "o.xml", *order) for number in (1, 2, 3)],
        "customer_files": [
            (
                1,
                "c.csv",
                timestamp,
                make_customer_csv(("CUST-001", "asha rao", HOT_MOBILE, "North")),
            )
        ],
        "order_files": [(1, "o.xml", timestamp, make_order_xml(order, order))],
    }


def make_edge_case_dataset(seed: int = 7) -> dict[str, list[tuple]]:
    """Build a dataset with ties, boundary values, refunds, gaps, orphan records, duplicates and malformed values.

    The data is skewed: about a third of the rows share one mobile number.
    """
    choice = random.Random(seed).choice
    mobiles = [f"98765{number:05d}" for number in range(40)]
    skewed_mobiles = mobiles + [HOT_MOBILE] * 20
    epsilon = timedelta(microseconds=1)
    cutoff = datetime(2025, 3, 2, 6)
    boundaries = [
        cutoff,
        datetime(2025, 4, 1, 6),
        datetime(2025, 2, 15, 6),
        datetime(2024, 4, 1, 6),
    ]
    timestamps = [
        boundary + step * epsilon for boundary in boundaries for step in (-1, 0, 1)
    ]
    timestamps += [
        datetime(2023, 1, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
        datetime(2026, 2, 1),
    ]
    timestamps += [cutoff + timedelta(days=day, hours=day) for day in range(0, 28, 4)]
    names = [
        "asha rao",
        f" RAVI{NBSP}\tkumar ",
        "o'neil d-souza",
        'a, "b"',
        "émile öz",
        "\N{GRINNING FACE}" * 12,
        "Jo",
    ]
    names += ["very long " * 4000]
    skus = [
        "SKU-1001",
        "SKU-2001",
        "SKU-3001",
        "SKU-4001",
        "SKU-9001",
        "SKU-GC1",
        "SKU-xSKU-2",
    ]

    def sample_value(valid: list, invalid: list) -> str | None:
        return choice(choice([valid] * 14 + [[*invalid, None, "", f" {NBSP}\n"]]))

    def sample_raw_mobile() -> str | None:
        mobile = choice(skewed_mobiles)
        valid = [mobile] * 4 + [
            f"+91 {mobile}",
            f" {mobile[:5]}-{mobile[5:]}",
            f"910{mobile}",
        ]
        return sample_value(valid, [mobile[1:], "5" + mobile[1:], "९८७६५४३२१०", "abc"])

    def make_customer_record() -> tuple:
        number = choice(range(70))
        record = (
            sample_value(
                [f"CUST-{number:03d}", f" CUST-{number:03d}\t"], ["cust-1", "CUST"]
            ),
            sample_value(names, ["x", " \N{GRINNING FACE} "]),
            sample_raw_mobile(),
            sample_value([*REGIONS, " East "], ["north", "Mars"]),
        )
        return choice([record] * 20 + [(None, "", " ", None)])

    def make_order_record() -> tuple:
        number = choice([*range(280, 400), *[1] * 60])
        day = choice(range(1, 29))
        valid_timestamps = [
            f"2025-09-{day:02d}T06:00:00",
            f"2025-8-{day}",
            f"{day}/7/2025 5:59:59",
            "1-9-2025 6:0:0",
        ]
        valid_timestamps += [
            "2025-09-01T05:59:59.999999",
            " 2025-10-01 23:59:59 ",
            "2025-10-02",
            "2026-01-01T0:0:0.5",
        ]
        return (
            sample_value(
                [f"ORD-{number:04d}", f"{NBSP}ORD-{number:04d} "], ["ord-1", "17"]
            ),
            sample_raw_mobile(),
            sample_value(
                valid_timestamps,
                [
                    "2025-02-30",
                    "2025-09-01T06:00:00Z",
                    "2025-09-01 06:00:00.5",
                    "1/9-2025 6:0:0",
                ],
            ),
            sample_value(skus, ["sku-1"]),
            sample_value(
                ["1", "2", "2.9", "3 pcs"], ["0", "0.5", "-1", "1-2", "2147483648"]
            ),
            sample_value(
                ["100", "250.50", "₹1,000.00", "20", "29.5", "100000", "300001"],
                ["0", "-5", "Rs.500", "1.2.3"],
            ),
        )

    def make_feed_rows(records: list[tuple]) -> list[tuple]:
        days = [
            date(2025, 8, 20) + timedelta(days=choice(range(0, 60, 3))) for _ in records
        ]
        return [
            (7 * number, day, f"drop-{day}", *record)
            for number, (day, record) in enumerate(zip(days, records))
        ]

    def make_file_rows(texts: list[str | None], extension: str) -> list[tuple]:
        start = datetime(2025, 8, 29)
        delivery_times = [
            start + timedelta(days=choice(range(6)), hours=choice(range(24)))
            for _ in texts
        ]
        return [
            (n, f"drop-{n}{choice([extension, '', '.a.B'])}", delivery_times[n], text)
            for n, text in enumerate(texts)
        ]

    csv_texts = [
        make_customer_csv(
            *[make_customer_record() for _ in range(8)], delimiter=choice(",;\t|")
        )
        for _ in range(10)
    ]
    xml_texts = [
        make_order_xml(*[make_order_record() for _ in range(25)]) for _ in range(10)
    ]
    details = [
        ("Token", "made-up"),
        ("PHONE", "123"),
        ("phone", None),
        ("key", None),
        (" key", "x"),
        (None, "x"),
        None,
    ]
    return {
        "stored_customers": [
            make_customer_row(number, mobile, choice(REGIONS[:4]), choice(names))
            for number, mobile in enumerate([*mobiles[:25], "6000000001", "6000000002"])
        ],
        "stored_orders": [
            make_order_row(
                number,
                choice(skewed_mobiles),
                choice(timestamps),
                choice([100.0, 100.0, 250.5, 0.0, -40.0]),
                choice(skus),
            )
            for number in range(300)
        ],
        "customer_feed": make_feed_rows([make_customer_record() for _ in range(90)]),
        "order_feed": make_feed_rows(
            [make_order_record() for _ in range(700)] + [(None,) * 6]
        ),
        "customer_files": make_file_rows(
            [*csv_texts, csv_texts[0], None, "", "id,name\n1,2\n"], ".csv"
        ),
        "order_files": make_file_rows(
            [*xml_texts, xml_texts[0], None, "", xml_texts[1][:-3], "<orders/>"], ".XML"
        ),
        "issue_reports": [
            (LOADED_AT, None, None),
            (LOADED_AT, "a", []),
            *[(LOADED_AT, "b", details)] * 2,
        ],
    }
