"""Load user messages into an SCD Type 2 profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.users import detect_profile_changes, build_profile_versions
from tillflow.sources.feeds import USERS
from tillflow.sources.folders import materialize
from tillflow.sources.keyed_tables import RankedTable, RevisedTable


class ProfileHistory:
    """Stores every version of each user's profile with its validity interval.

    Source messages are retained alongside the versions to handle out-of-order data: a late
    message that falls between two stored ones can turn a former no-op into a new version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.messages = RankedTable(
            spark,
            f"{root}/profile_messages",
            f"{USERS.schema}, row_no int",
            keys=["id", "msg_id", "row_no"],
            precedence=["arrived_at"],
        )
        self.table = RevisedTable(
            spark,
            f"{root}/profile_history",
            """user_id string, version_no int, login_name string, user_level string,
               birthday string, gender string, valid_from timestamp, valid_to timestamp,
               is_current boolean""",
            keys=["user_id", "version_no"],
        )

    def merge(self, user_messages: DataFrame, load_id: int) -> None:
        """Expire and insert versions for the users in a load, writing only changed rows.

        Load ids increase from 0. Rerunning a load is a no-op.
        """
        self.messages.put(user_messages)
        user_ids = user_messages.select("id")
        changes = materialize(
            detect_profile_changes(materialize(self.messages.lookup(user_ids)))
        )
        history = self.table.for_batch(load_id)
        history.revise(
            history.lookup(user_ids.toDF("user_id")), build_profile_versions(changes)
        )
