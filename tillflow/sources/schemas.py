"""Schemas of the shop's input tables. Source system IDs are strings, matching the wire format."""

from tillflow.functions.images import ROW_IMAGE_TYPE

REQUESTS = (
    "request_id bigint, received_at timestamp, client_time bigint, log_string string"
)

CHANGE_ENTRIES = f"""
    entry_id bigint, executed_at timestamp, db_name string, table_name string,
    entry_type string, op string,
    row_changes array<struct<before_cols: {ROW_IMAGE_TYPE}, after_cols: {ROW_IMAGE_TYPE}>>
"""

# Fields of the JSON messages on the five topics. Logs also carry `type` and `ts`.
STARTUP_FIELDS = ("mid", "uid", "os", "appid", "area", "ch", "vs")
EVENT_FIELDS = ("mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid", "itemid")
ORDER_COLUMNS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
ORDER_LINE_COLUMNS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
USER_COLUMNS = ("id", "login_name", "user_level", "birthday", "gender")

SKU_SCHEMA = """
    sku_id string, spu_id string, sku_name string, sku_tm_id string,
    sku_category1_id string, sku_category1_name string,
    sku_category2_id string, sku_category2_name string,
    sku_category3_id string, sku_category3_name string
"""

PROVINCE_SCHEMA = "province_id string, province_name string"

DEVICE_REVIEW_SCHEMA = "mid string, is_abuse int, reviewed_at timestamp"

PAYMENT_ADJUSTMENT_SCHEMA = """
    adjustment_id bigint, order_id string, kind string, amount string, booked_at timestamp
"""

SKU_TITLE_SCHEMA = "sku_id string, title string"

SEARCH_WORD_SCHEMA = "word string"

SALE_SEARCH_SCHEMA = "search_id bigint, search_date string, keyword string"


def build_string_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)
