"""Record builders for the input feeds and a streaming job harness. All values are synthetic."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, timestamp_at, epoch_ms_at, rows


class StreamJobHarness:
    """Runs a job with one directory per input; each `feed` call restarts it for one batch."""

    def __init__(self, spark, root: Path, job_class, *input_schemas: str, **options):
        self.inboxes = {
            root / f"inbox-{i}": schema for i, schema in enumerate(input_schemas)
        }
        for input_dir in self.inboxes:
            input_dir.mkdir(parents=True)
        locations = {
            "output": str(root / "out"),
            "checkpoint": str(root / "checkpoint"),
        }
        options = {"state_partitions": 2, **locations, **options}
        self.job = job_class(spark, *map(str, self.inboxes), **options)

    def land(self, *inputs: list[dict]) -> None:
        for (input_dir, schema), records in zip(
            self.inboxes.items(), inputs, strict=True
        ):
            pq.write_table(
                make_arrow_table(schema, records),
                input_dir / f"{uuid.uuid4().hex}.parquet",
            )

    def feed(self, *inputs: list[dict]) -> None:
        self.land(*inputs)
        self.job.catch_up()

    def stored(self, *columns: str) -> list[tuple]:
        return rows(self.job.table.read(), *columns)


def make_log(log_id: int, seconds: float, **fields) -> dict:
    return {
        "log_id": log_id,
        "mid": "m",
        "ts": epoch_ms_at(seconds),
        "arrived_at": timestamp_at(seconds),
        **fields,
    }


def make_message(msg_id: int, row_id: str, arrival: float = 0, **fields) -> dict:
    return {
        "msg_id": msg_id,
        "id": row_id,
        "arrived_at": timestamp_at(arrival),
        **fields,
    }


def order(msg_id: int, row_id: str, created_seconds: float = 0, **fields) -> dict:
    defaults = {"user_id": "u", "create_time": f"{timestamp_at(created_seconds):%F %T}"}
    return make_message(msg_id, row_id, **{**defaults, **fields})


def make_change_entry(entry_id: int, seconds: float, op: str, **row) -> dict:
    row_image = {"before_cols" if op == "DELETE" else "after_cols": list(row.items())}
    metadata = {
        "db_name": "shop",
        "table_name": "order_info",
        "entry_type": "ROWDATA",
        "op": op,
    }
    return {
        "entry_id": entry_id,
        "executed_at": timestamp_at(seconds),
        "row_changes": [row_image],
        **metadata,
    }
