"""Profiled columns of the write-off records, with their sentinel checks and metric names."""

from depotflow.functions.sentinels import is_non_positive, is_empty, is_zero
from depotflow.operators.profile import ProfiledColumn
from depotflow.schemas import WRITEOFF


def _id_column(name: str) -> ProfiledColumn:
    return ProfiledColumn(
        name, is_non_positive, f"qty_null_{name}", f"qty_{name}", f"uniq_{name}"
    )


def _name_column(name: str) -> ProfiledColumn:
    return ProfiledColumn(name, is_empty, f"qty_none_{name}")


# Metric names and order match the quality dashboard. Despite their name, the qty_null_* metrics
# count sentinel values, not nulls.
REPORT_COLUMNS = [
    ProfiledColumn(
        "shk_id", is_non_positive, "qty_null_shk_id", "qty_shk", "uniq_shk_id"
    ),
    _id_column("wbsticker_id"),
    _id_column("employee_id"),
    ProfiledColumn(
        "state_id", is_empty, "qty_none_state_id", "qty_state_id", "uniq_state_id"
    ),
    _id_column("place_cod"),
    _id_column("wh_id"),
    _id_column("tare_id"),
    _id_column("employee_id_writeoff"),
    _id_column("wh_id_writeoff"),
    ProfiledColumn("lostreason_id", is_zero, "qty_none_lostreason_id"),
    _name_column("employee_name"),
    _name_column("place_name"),
    _name_column("wh_name"),
    _name_column("employee_name_writeoff"),
    _name_column("wh_name_writeoff"),
]

# The same columns keyed by name, in table schema order.
PROFILED_COLUMNS = {
    column.name: column
    for column in sorted(
        REPORT_COLUMNS, key=lambda column: WRITEOFF.names.index(column.name)
    )
}
