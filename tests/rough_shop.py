"""Generate a small, fully synthetic shop dataset that is far dirtier than the real data.

IDs are drawn from small pools and timestamps from a coarse grid. This produces frequent ties,
resent records that move existing rows, exact boundary values and key skew (one hot key holds a
third of the rows).
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, timestamp_at
from tillflow.functions.times import epoch_ms
from tillflow.sources import schemas
from tillflow.sources.feeds import EVENTS, LINES, ORDERS, STARTUPS, USERS

SCHEMAS = {
    "app_logs": schemas.REQUESTS,
    "binlog_entries": schemas.CHANGE_ENTRIES,
    "startup_logs": STARTUPS.schema,
    "event_logs": EVENTS.schema,
    "order_info": ORDERS.schema,
    "order_detail": LINES.schema,
    "user_info": USERS.schema,
    "sku_info": schemas.SKU_SCHEMA,
    "province_info": schemas.PROVINCE_SCHEMA,
    "device_reviews": schemas.DEVICE_REVIEW_SCHEMA,
    "payment_adjustments": schemas.PAYMENT_ADJUSTMENT_SCHEMA,
    "sku_titles": schemas.SKU_TITLE_SCHEMA,
    "search_words": schemas.SEARCH_WORD_SCHEMA,
    "sale_searches": schemas.SALE_SEARCH_SCHEMA,
}

DAY_SECONDS = 86_400
PEAK_TIME_OFFSETS = [
    -55 * DAY_SECONDS,
    -20 * DAY_SECONDS,
    -9 * DAY_SECONDS,
    -7 * DAY_SECONDS,
    -DAY_SECONDS,
    0,
    0,
    0,
    1920,
    43_200,
    2 * DAY_SECONDS,
]
EDGE_CASE_STRINGS = [None, "", " ", "MID_1", "mid_1 ", "\uff5e", "\U0001f600", "é", "7"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2019-03-04",
    "2019-02-30 10:00:00",
    "2019-03-04 24:00:00",
    "x",
]
INVALID_TIMESTAMPS += [
    " 2019-03-04 01:00:00",
    "2019-03-04 01:00:00\n",
    "2019-03-04T01:00:00",
]
AMOUNTS = ["10", "10.5", "0", "-3.25", "007.10", "9999999999.99", "19.99", "250.00"]
AMOUNTS += [None, "", "1,50", "1.234", " 5", "1e3", "12345678901", "\uff15", ".5"]
BIRTHDAYS = [
    "1999-03-09",
    "1999-03-10",
    "1988-03-11",
    "1988-03-12",
    "2031-01-01",
    "1500-06-01",
]
BIRTHDAYS += ["2019-03-04", None, "", "1997-02-29", "0000-00-00", "1990/01/01"]
SKU_NAMES = [
    "Smart phone X1",
    "PHONE, smart (phone)",
    "smartphone",
    "【新品】smart phone 黑色",
]
SKU_NAMES += ["Crème brûlée_set ½ ٣", "smart-phone", "---", "", None]
EVENT_IDS = (
    ["coupon"] * 14 + ["addCart"] * 4 + ["clickItem"] * 3 + ["Coupon", "addFavor", None]
)


def write_shop_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write all shop tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


class DirtyShopGenerator(random.Random):
    """Seeded random generator for dirty shop tables."""

    def tables(self) -> dict[str, list[dict]]:
        """Generate the shop's rows, keyed by table name."""
        return {
            "app_logs": [self.request(n) for n in range(900)],
            "binlog_entries": self.with_copies(
                [self.entry(n) for n in self.positions(700)]
            ),
            "startup_logs": self.logs(self.startup, 500),
            "event_logs": self.logs(self.event, 1800),
            "order_info": self.messages(self.order, 320),
            "order_detail": self.messages(self.line, 700),
            "user_info": self.messages(self.user, 120),
            "sku_info": [self.sku(n) for n in range(9)],
            "province_info": [
                {"province_id": str(n), "province_name": None} for n in range(5)
            ],
            "device_reviews": [self.review(n) for n in range(1, 16)],
            "payment_adjustments": self.with_copies(
                [self.adjustment(n) for n in range(80)]
            ),
        }

    def key(self, cardinality: int, prefix: str = "") -> str | None:
        """Return a skewed ID (0 about a third of the time) or, occasionally, an edge-case value."""
        if self.random() < 0.08:
            return self.choice(EDGE_CASE_STRINGS)
        return f"{prefix}{0 if self.random() < 0.33 else self.randrange(cardinality)}"

    def positions(self, count: int) -> list[int]:
        """Return unique, non-contiguous message IDs that are uncorrelated with time."""
        return self.sample(range(1, 400_000), count)

    def moment(self) -> datetime:
        """Return a timestamp near a peak time, within 1 ms of a five-second boundary."""
        offset = 5 * self.randint(-12, 12) + self.choice([0, 0, 0, 0.001, -0.001, 300])
        return timestamp_at(self.choice(PEAK_TIME_OFFSETS) + offset)

    def time_text(self) -> str | None:
        """Return a timestamp string in the database format or, occasionally, an invalid value."""
        return (
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.12
            else f"{self.moment():%F %T}"
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Add duplicates, including one heavily duplicated row, and shuffle the result."""
        with_duplicates = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))

    def logs(self, make_fields, count: int) -> list[dict]:
        """Generate ingested logs, some arriving days late and some before their event time."""
        logs = []
        for log_id in self.positions(count):
            event_time = self.moment()
            delay = timedelta(
                seconds=self.choice(
                    [0, 0.0004, 2, 90, -3, 2 * DAY_SECONDS, 9 * DAY_SECONDS]
                )
            )
            metadata = {
                "log_id": log_id,
                "ts": epoch_ms(event_time),
                "arrived_at": event_time + delay,
            }
            logs.append({**make_fields(), **metadata})
        return self.with_copies(logs)

    def messages(self, make_fields, count: int) -> list[dict]:
        """Generate ingested messages for a database feed."""
        messages = []
        for msg_id in self.positions(count):
            arrival = self.moment() + timedelta(microseconds=self.choice([0, 0, 1]))
            row = make_fields()
            messages.append(
                {**row, "id": row["id"] or "", "msg_id": msg_id, "arrived_at": arrival}
            )
        return messages

    def client(self) -> dict:
        """Generate the client fields common to all logs."""
        return {
            "mid": self.key(12, "mid_"),
            "uid": self.key(14),
            "os": self.choice(["ios", "iOS", None]),
            "appid": "shop",
            "area": self.choice(["north", "", None]),
        }

    def startup(self) -> dict:
        """Generate a startup log payload."""
        channel = self.choice(["a", "b", "", None])
        version = self.choice(["1", "1", "2", None])
        return {"log_type": "startup", **self.client(), "ch": channel, "vs": version}

    def event(self) -> dict:
        """Generate an event log payload."""
        pages = {"pgid": self.key(4), "npgid": self.key(6)}
        action = {"evid": self.choice(EVENT_IDS), "itemid": self.key(14), **pages}
        return {
            "log_type": self.choice(["event", None, "Startup"]),
            **self.client(),
            **action,
        }

    def request(self, request_id: int) -> dict:
        """Generate a raw request whose JSON body may be malformed."""
        log = self.startup() if self.random() < 0.25 else self.event()
        log["type"] = log.pop("log_type")
        extras = [
            ("ts", 5),
            ("uid", 3),
            ("ext", {"ts": 1, "type": "startup"}),
            ("a.b\n", [1.5]),
        ]
        extras += [
            ("debug", True),
            ("os", {"v": [1, "é"]}),
            ("MID", "{x"),
            ("ts", None),
        ]
        log.update(self.sample(extras, self.choice([0, 0, 0, 1, 2])))
        shuffled = dict(
            self.sample(list(log.items()), len(log) - self.choice([0, 0, 0, 1]))
        )
        body = json.dumps(
            shuffled, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        if self.random() < 0.08:
            body = self.choice(
                [None, "", "null", "{}", body[:-3], f"[{body}]", body + "x", "12"]
            )
        received_at = self.moment() + timedelta(microseconds=self.choice([0, 999]))
        client_ms = self.choice(
            [None, 0, epoch_ms(received_at) + self.randint(-200_000, 200_000)]
        )
        return dict(
            request_id=request_id,
            received_at=received_at,
            client_time=client_ms,
            log_string=body,
        )

    def order(self) -> dict:
        """Generate an order row."""
        return {
            "id": self.key(150),
            "user_id": self.key(40),
            "province_id": self.key(4),
            "consignee_tel": self.choice(
                [None, "", "12", "5550100", "555-0100", "😀555 0199"]
            ),
            "order_status": self.choice(["1", "1", "1", "2", "2", "3", "", None]),
            "order_comment": self.choice(["", 'two\n"lines"', None]),
            "total_amount": self.choice(AMOUNTS),
            "parent_order_id": self.choice([None, self.key(170), self.key(170)]),
            **{
                name: self.time_text()
                for name in ("create_time", "expire_time", "operate_time")
            },
        }

    def line(self) -> dict:
        """Generate an order line row."""
        return {
            "id": self.key(900),
            "order_id": self.key(120),
            "sku_id": self.key(12) if self.random() < 0.1 else str(self.randrange(6)),
            "sku_name": self.choice(SKU_NAMES),
            "order_price": self.choice(AMOUNTS),
            "sku_num": self.choice(
                ["1", "2", "0", "0003", "9999", "10000", "-1", "1.0", "", None]
            ),
        }

    def user(self) -> dict:
        """Generate a user row, often with the same profile attributes as other rows."""
        if self.random() < 0.4:
            return {"id": self.key(30), "user_level": "1"}
        return {
            "id": self.key(30),
            "login_name": self.choice(["name", "", None]),
            "user_level": self.choice(["1", "2", "", "unknown", None]),
            "birthday": self.choice(BIRTHDAYS),
            "gender": self.choice(["M", "F", "m", "", None]),
        }

    def payment(self) -> dict:
        """Generate a payment row."""
        return {
            "id": self.key(90),
            "order_id": self.key(150),
            "total_amount": self.choice(AMOUNTS),
        }

    def adjustment(self, adjustment_id: int) -> dict:
        """Generate a payment adjustment row."""
        kind = self.choice(["charge"] * 4 + ["refund"] * 3 + ["Charge", None])
        fields = {
            "kind": kind,
            "amount": self.choice(AMOUNTS[:10]),
            "booked_at": self.moment(),
        }
        return {"adjustment_id": adjustment_id, "order_id": self.key(150), **fields}

    def image(self, row: dict) -> list | None:
        """Convert a row to a CDC image that may be missing or have duplicate or null names."""
        columns = [
            {"col_name": name, "col_value": value} for name, value in row.items()
        ]
        if self.random() < 0.2:
            name = self.choice([None, "added", "ID", *row])
            index = self.randrange(len(columns) + 1)
            columns.insert(index, {"col_name": name, "col_value": self.key(9)})
        return (
            self.choice([None, [], [None, *columns]])
            if self.random() < 0.06
            else columns
        )

    def entry(self, entry_id: int) -> dict:
        """Generate a binlog entry."""
        factories = {
            "order_info": self.order,
            "order_detail": self.line,
            "user_info": self.user,
        }
        table = self.choice(
            [*factories, *factories, "order_info", "payment_info", None]
        )
        make_row = factories.get(table, self.payment)
        changes = [
            {
                "before_cols": self.image(make_row()),
                "after_cols": self.image(make_row()),
            }
            for _ in range(self.choice([0, 1, 1, 2, 4]))
        ]
        return {
            "entry_id": entry_id,
            "executed_at": self.moment(),
            "db_name": self.choice(["shop"] * 12 + ["shop_test", None]),
            "table_name": table,
            "entry_type": self.choice(["ROWDATA"] * 12 + ["HEARTBEAT"]),
            "op": self.choice(
                ["INSERT"] * 5 + ["UPDATE"] * 4 + ["DELETE", "ALTER", None]
            ),
            "row_changes": self.choice([changes] * 12 + [None, [None, *changes]]),
        }

    def sku(self, sku_id: int) -> dict:
        """Generate a SKU row whose category hierarchy may have missing levels."""
        levels = {
            f"sku_category{n}_id": self.choice(["a", "b", "c", "", None])
            for n in (1, 2, 3)
        }
        return {
            "sku_id": str(sku_id),
            "sku_name": "listed",
            "sku_tm_id": self.key(3),
            **levels,
        }

    def review(self, device_id: int) -> dict:
        """Generate a manual device review. The last few device IDs have no matching logs."""
        reviewed_at = timestamp_at(self.choice([8, 13, 14, 15]) * DAY_SECONDS)
        return {
            "mid": f"mid_{device_id}",
            "is_abuse": int(device_id % 5 == 0),
            "reviewed_at": reviewed_at,
        }
