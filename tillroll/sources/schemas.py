"""Schemas and constraints for the source tables.

The only constraints are non-null ``required`` columns and a unique ``key``. All other columns are
nullable, and foreign keys may have no matching row.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, non-null columns and optional primary key."""

    schema: StructType
    required: tuple[str, ...] = ()
    key: str | None = None


def _table_spec(
    key: str | None = None, required: tuple[str, ...] = (), **columns: DataType
) -> TableSpec:
    schema = StructType([StructField(name, dtype) for name, dtype in columns.items()])
    return TableSpec(schema, (key, *required) if key else required, key)


_ID = LongType()
_TEXT = StringType()
_DAY = DateType()
_TIME = TimestampNTZType()

# Dispatch attributes of an order. All except runner_id are manually entered free text.
DISPATCH_COLUMNS = {
    "runner_id": _ID,
    "pickup_time": _TEXT,
    "distance": _TEXT,
    "duration": _TEXT,
    "cancellation": _TEXT,
}

BASE_TABLES = {
    "restaurant_sales": _table_spec(customer_id=_TEXT, order_date=_DAY, product_id=_ID),
    "menu": _table_spec(
        key="product_id", product_id=_ID, product_name=_TEXT, price=DecimalType(12, 2)
    ),
    "members": _table_spec(key="customer_id", customer_id=_TEXT, join_date=_DAY),
    "customer_orders": _table_spec(
        required=("order_id",),
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        exclusions=_TEXT,
        extras=_TEXT,
        order_time=_TIME,
    ),
    "runner_orders": _table_spec(key="order_id", order_id=_ID, **DISPATCH_COLUMNS),
    "runners": _table_spec(key="runner_id", runner_id=_ID, registration_date=_DAY),
    "pizza_names": _table_spec(key="pizza_id", pizza_id=_ID, pizza_name=_TEXT),
    "pizza_recipes": _table_spec(key="pizza_id", pizza_id=_ID, toppings=_TEXT),
    "pizza_toppings": _table_spec(key="topping_id", topping_id=_ID, topping_name=_TEXT),
}

CHANGE_FEEDS = {
    "runner_order_updates": _table_spec(
        required=("update_id", "order_id", "updated_at", "is_deleted"),
        update_id=_ID,
        order_id=_ID,
        updated_at=_TIME,
        is_deleted=BooleanType(),
        **DISPATCH_COLUMNS,
    ),
}

TABLES = BASE_TABLES | CHANGE_FEEDS

ORDER_TABLES = ("customer_orders", "runner_orders")
