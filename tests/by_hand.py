"""Row-by-row Python reference implementation of the shop's business rules, used to verify the Spark jobs."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from typing import NamedTuple
from xml.etree import ElementTree

from tests.support import read_table_rows
from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, REGIONS

csv.field_size_limit(2**31 - 1)

_DATE = r"(?P<year>\d{4})-(?P<month>\d\d?)-(?P<day>\d\d?)"
_TIME = r"(?P<hour>\d\d?):(?P<minute>\d\d?):(?P<second>\d\d?)"
_TIMESTAMP_PATTERNS = (
    _DATE,
    f"{_DATE}[T ]{_TIME}",
    rf"{_DATE}T{_TIME}\.(?P<microsecond>\d{{1,6}})",
    rf"(?P<day>\d\d?)([-/])(?P<month>\d\d?)\2(?P<year>\d{{4}}) {_TIME}",
)


class Customer(NamedTuple):
    customer_id: str
    name: str
    mobile: str
    region: str


class Order(NamedTuple):
    order_id: str
    mobile: str
    time: datetime
    sku_id: str
    items: int
    amount: float


class DeliveredRecord(NamedTuple):
    """A valid record with its source file id and delivery time."""

    record: Customer | Order
    file_id: int
    delivered_at: datetime


def parse_csv_records(text: str | None) -> list[tuple]:
    """Return each record's row number, four customer fields and whether it has fewer columns than the header."""
    delimiter = max(",;\t|", key=(text or "").split("\n")[0].count)
    header, *rows = list(
        csv.reader(io.StringIO(text or "", newline=""), delimiter=delimiter)
    ) or [[]]
    if not set(CUSTOMER_FIELDS) <= set(header):
        return []
    records = []
    for row_number, row in enumerate(filter(None, rows), 2):
        cells = dict(zip(header, row + [""] * len(header)))
        fields = [cells[name] for name in CUSTOMER_FIELDS]
        if "".join(fields).strip():
            records.append((row_number, *fields, len(row) < len(header)))
    return records


def validate_xml(text: str | None) -> tuple[str, str | None, int]:
    """Return the validation status, root tag and order count."""
    if not text:
        return "empty", None, 0
    try:
        root = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return "malformed", None, 0
    if root.tag != "orders":
        return "wrong_root", root.tag, 0
    return (
        "accepted" if root.findall("order") else "no_orders",
        root.tag,
        len(root.findall("order")),
    )


def parse_xml_records(text: str | None) -> list[tuple]:
    """Return each record's position and six order fields."""
    orders = (
        ElementTree.fromstring(text).findall("order")
        if validate_xml(text)[0] == "accepted"
        else []
    )
    return [
        (n, *[element.findtext(name, "").strip() for name in ORDER_FIELDS])
        for n, element in enumerate(orders, 1)
    ]


def mobile(raw: str | None) -> str | None:
    match = re.fullmatch(r"([6-9]\d{9})|91(\d{10,11})", re.sub("[^0-9]", "", raw or ""))
    return match and match[match.lastindex]


def number(raw: str | None) -> float | None:
    try:
        return float(
            "".join(character for character in raw or "" if character in "0123456789.-")
        )
    except ValueError:
        return None


def order_time(raw: str | None) -> datetime | None:
    matches = [
        re.fullmatch(pattern, (raw or "").strip(), re.ASCII)
        for pattern in _TIMESTAMP_PATTERNS
    ]
    for parts in [match.groupdict() for match in matches if match]:
        parts["microsecond"] = parts.get("microsecond", "").ljust(6, "0")
        try:
            return datetime(**{name: int(digits) for name, digits in parts.items()})
        except ValueError:
            return None
    return None


def clean_customer(*raw: str) -> Customer | None:
    """Return the normalized customer, or None if the record is invalid."""
    customer_id, name, raw_mobile, region = map(str.strip, raw)
    words = [
        word[0].upper() + word.lower()[len(word[0].lower()) :] for word in name.split()
    ]
    cleaned = Customer(customer_id, " ".join(words), mobile(raw_mobile), region)
    is_valid = (
        customer_id.startswith("CUST-")
        and len(name) > 1
        and cleaned.mobile
        and region in REGIONS
    )
    return cleaned if is_valid else None


def clean_order(*raw: str) -> Order | None:
    """Return the normalized order, or None if the record is invalid."""
    order_id, raw_mobile, time, sku_id, items, amount = map(str.strip, raw)
    cleaned = Order(
        order_id,
        mobile(raw_mobile),
        order_time(time),
        sku_id,
        int(number(items) or 0),
        number(amount),
    )
    is_complete = (
        all(cleaned) and order_id.startswith("ORD-") and sku_id.startswith("SKU-")
    )
    is_valid = (
        is_complete
        and 0 < cleaned.items < 2**31
        and 10 <= cleaned.amount / cleaned.items <= 100_000
    )
    return cleaned if is_valid else None


def read_valid_customers(data_dir: str) -> list[DeliveredRecord]:
    """Read the valid records from the customer files in ``data_dir``, in arrival order."""
    return _read_valid_records(
        data_dir,
        "customer_files",
        lambda text: [clean_customer(*row[1:5]) for row in parse_csv_records(text)],
    )


def read_valid_orders(data_dir: str) -> list[DeliveredRecord]:
    """Read the valid records from the order files in ``data_dir``, in arrival order."""
    return _read_valid_records(
        data_dir,
        "order_files",
        lambda text: [clean_order(*row[1:]) for row in parse_xml_records(text)],
    )


def resolve_customer_upserts(
    records: list[Customer], existing_rows: Iterable[tuple]
) -> tuple[list[Customer], int]:
    """Return the deduplicated records to upsert and the number rejected for mobile number conflicts."""
    customer_id_by_mobile = {row[2]: row[0] for row in existing_rows}
    latest_indices = sorted(
        {record.customer_id: index for index, record in enumerate(records)}.values()
    )
    candidates = [records[index] for index in latest_indices]
    accepted = [
        record
        for record in candidates
        if customer_id_by_mobile.setdefault(record.mobile, record.customer_id)
        == record.customer_id
    ]
    return accepted, len(candidates) - len(accepted)


def simulate_daily_loads(
    data_dir: str,
) -> tuple[list[tuple], list[tuple], int, list[DeliveredRecord]]:
    """Simulate one incremental load per delivery date.

    Return the final customers, the orders with their source file ids, the rejected customer count and the rejected
    orders.
    """
    customers = {
        row[0]: row[:4] for row in read_table_rows(data_dir, "stored_customers")
    }
    orders = {
        row[0]: (*row[:6], None) for row in read_table_rows(data_dir, "stored_orders")
    }
    daily_batches = defaultdict(lambda: ([], []))
    rejected_customer_count = 0
    rejected_orders = []
    for source_index, deliveries in enumerate(
        (read_valid_customers(data_dir), read_valid_orders(data_dir))
    ):
        for delivery in deliveries:
            daily_batches[delivery.delivered_at.date()][source_index].append(delivery)
    for day in sorted(daily_batches):
        upserts, rejected_count = resolve_customer_upserts(
            [delivery.record for delivery in daily_batches[day][0]], customers.values()
        )
        customers |= {customer.customer_id: customer for customer in upserts}
        rejected_customer_count += rejected_count
        mobiles = {row[2] for row in customers.values()}
        accepted_orders = [
            delivery
            for delivery in daily_batches[day][1]
            if delivery.record.mobile in mobiles
        ]
        orders |= {
            delivery.record.order_id: (*delivery.record, delivery.file_id)
            for delivery in accepted_orders
        }
        rejected_orders += [
            delivery
            for delivery in daily_batches[day][1]
            if delivery.record.mobile not in mobiles
        ]
    return (
        list(customers.values()),
        list(orders.values()),
        rejected_customer_count,
        rejected_orders,
    )


def totals(
    orders: Iterable[Order], key: Callable[[Order], str]
) -> list[tuple[str, int, float]]:
    """Group orders by ``key`` and return each key with its order count and total amount."""
    amounts_by_key = defaultdict(list)
    for order in orders:
        amounts_by_key[key(order)].append(order.amount)
    return [
        (group_key, len(amounts), sum(amounts))
        for group_key, amounts in amounts_by_key.items()
    ]


def _read_valid_records(
    data_dir: str, table: str, parse: Callable[[str], list]
) -> list[DeliveredRecord]:
    files = sorted(read_table_rows(data_dir, table))
    return [
        DeliveredRecord(record, file_id, delivered_at)
        for file_id, _, delivered_at, text in files
        for record in parse(text)
        if record
    ]
