"""Fixed schemas for the input tables.

``shk_id`` is an item's barcode, ``wbsticker_id`` its sticker, ``tare_id`` a container,
``place_cod`` a storage place, ``wh_id`` a warehouse block and ``office_id`` a site with blocks.
Timestamps have no time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(*schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named nullable columns."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


SCAN = columns(shk_id=LONG, dt=TIME, state_id=TEXT)
NUMBERED_SCAN = columns(columns(seq=LONG), SCAN)
LOGGED_SCAN = columns(NUMBERED_SCAN, inserted_at=TIME)
BUFFER_INSERT = columns(
    insert_id=LONG,
    sent_at=TIME,
    tuples=ArrayType(columns(shk_id=TEXT, dt=TEXT, state_id=TEXT)),
)

POSITION = columns(partition_no=LONG, offset_no=LONG)
MESSAGE = columns(POSITION, sent_at=TIME, payload=BINARY)
# Producer timestamps are not unique, so partition and offset act as tie-breakers.
MESSAGE_ORDER = ["sent_at", *POSITION.names]

ITEM_TARE = columns(shk_id=LONG, tare_id=LONG)
LOSS = columns(shk_id=LONG, lostreason_id=LONG, state_id_last=TEXT, dt_lost=TIME)
LOSS_MART = columns(load_id=LONG, qty=LONG, lostreason_id=LONG, state_id_last=TEXT)
OFFICE = columns(row_no=LONG, office_id=LONG, open_date=DATE, loaded_at=TIME)
TEXT_LINE = columns(line_no=LONG, line_text=TEXT)
WRITEOFF = columns(
    shk_id=LONG,
    dt_last=TIME,
    wbsticker_id=LONG,
    employee_id=LONG,
    employee_name=TEXT,
    state_id=TEXT,
    place_cod=LONG,
    place_name=TEXT,
    wh_id=LONG,
    wh_name=TEXT,
    tare_id=LONG,
    lostreason_id=LONG,
    employee_id_writeoff=LONG,
    employee_name_writeoff=TEXT,
    wh_id_writeoff=LONG,
    wh_name_writeoff=TEXT,
    dt_writeoff=TIME,
)

INPUT_TABLES = {
    "item_state_log": LOGGED_SCAN,
    "stored_item_states": NUMBERED_SCAN,
    "buffer_inserts": BUFFER_INSERT,
    "place_topic": MESSAGE,
    "tare_topic": MESSAGE,
    "item_tares": ITEM_TARE,
    "lost_items": LOSS,
    "loss_mart_loads": LOSS_MART,
    "writeoff_records": WRITEOFF,
    "branch_offices": OFFICE,
    "office_csv_lines": TEXT_LINE,
}
