"""Table declarations for the retail warehouse.

Every table is declared once: its columns and Spark types, its key, the
columns that must hold a value, text length limits, foreign keys and, for the
upserted layers, which columns an upsert overwrites and which of those move
``updated_at`` when they change.  Readers and checks take these declarations
instead of inferring anything from the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

AUDIT = ("created_at", "updated_at")
EXTRACT_TS = "extract_ts"


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """One table of the warehouse.

    ``columns`` lists business columns in their stored order, key first.
    ``update`` are overwritten by an upsert, ``track`` move ``updated_at``
    when they change and ``insert_only`` are set once when a key first
    arrives.  ``limits`` maps a text column to its longest allowed length in
    characters, trailing blanks not counted.
    """

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    required: tuple[str, ...] = ()
    limits: tuple[tuple[str, int], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    update: tuple[str, ...] = ()
    track: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()
    entity: str = ""
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    @property
    def source_name(self) -> str:
        return f"src_{self.name}"

    def source_schema(self) -> T.StructType:
        """Schema of a raw extract: business columns, source audit stamps, extract time."""
        fields = [T.StructField(c, t, True) for c, t in self.columns]
        fields += [T.StructField(c, T.TimestampNTZType(), True) for c in AUDIT]
        fields.append(T.StructField(EXTRACT_TS, T.TimestampNTZType(), True))
        return T.StructType(fields)

    def landing_schema(self) -> T.StructType:
        """Landing keeps the source's audit stamps but not the extract time."""
        fields = [T.StructField(c, t, True) for c, t in self.columns]
        fields += [T.StructField(c, T.TimestampNTZType(), True) for c in AUDIT]
        return T.StructType(fields)

    def staging_schema(self) -> T.StructType:
        """Staging adds a surrogate ``id`` in front and stamps its own audit times."""
        fields = [T.StructField("id", T.StringType(), False)]
        fields += [T.StructField(c, t, True) for c, t in self.columns]
        fields += [T.StructField(c, T.TimestampNTZType(), True) for c in AUDIT]
        return T.StructType(fields)

    @property
    def required_columns(self) -> list[str]:
        """Columns that must hold a value: the key first, then the declared ones."""
        return [self.key] + [c for c in self.required if c != self.key]


BIGINT = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()

CATEGORY = TableSpec(
    name="category",
    columns=(("category_id", BIGINT), ("name", TEXT), ("description", TEXT)),
    key="category_id",
    required=("name",),
    limits=(("name", 255),),
    update=("name", "description"),
    track=("name", "description"),
    entity="category",
)

SUBCATEGORY = TableSpec(
    name="subcategory",
    columns=(("subcategory_id", BIGINT), ("name", TEXT), ("category_id", BIGINT), ("description", TEXT)),
    key="subcategory_id",
    required=("name",),
    limits=(("name", 255),),
    foreign_keys=(ForeignKey("category_id", "category", "category_id"),),
    update=("name", "description"),
    track=("name", "description"),
    # A subcategory keeps the category it arrived with; later moves are not applied.
    insert_only=("category_id",),
    entity="subcategory",
)

CUSTOMER = TableSpec(
    name="customer",
    columns=(
        ("customer_id", BIGINT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("email", TEXT),
        ("phone", TEXT),
        ("address", TEXT),
    ),
    key="customer_id",
    required=("first_name", "last_name", "email"),
    limits=(("first_name", 255), ("last_name", 255), ("email", 255), ("phone", 100)),
    update=("first_name", "last_name", "email", "phone", "address"),
    track=("first_name", "last_name", "email", "phone", "address"),
    entity="customer",
)

ORDERS = TableSpec(
    name="orders",
    columns=(("order_id", TEXT), ("customer_id", BIGINT), ("order_date", DATE), ("status", TEXT)),
    key="order_id",
    required=("order_date", "status"),
    limits=(("order_id", 50), ("status", 50)),
    foreign_keys=(ForeignKey("customer_id", "customer", "customer_id"),),
    update=("customer_id", "order_date", "status"),
    track=("customer_id", "order_date", "status"),
    entity="orders",
)

PRODUCT = TableSpec(
    name="product",
    columns=(
        ("product_id", TEXT),
        ("name", TEXT),
        ("subcategory_id", BIGINT),
        ("price", MONEY),
        ("stock", INT),
    ),
    key="product_id",
    required=("name", "price", "stock"),
    limits=(("product_id", 100),),
    foreign_keys=(ForeignKey("subcategory_id", "subcategory", "subcategory_id"),),
    update=("name", "subcategory_id", "price", "stock"),
    track=("name", "subcategory_id", "price", "stock"),
    entity="product",
)

ORDER_DETAIL = TableSpec(
    name="order_detail",
    columns=(
        ("order_detail_id", BIGINT),
        ("order_id", TEXT),
        ("product_id", TEXT),
        ("quantity", INT),
        ("price", MONEY),
    ),
    key="order_detail_id",
    required=("quantity", "price"),
    limits=(("order_id", 50), ("product_id", 100)),
    foreign_keys=(
        ForeignKey("order_id", "orders", "order_id"),
        ForeignKey("product_id", "product", "product_id"),
    ),
    update=("order_id", "product_id", "quantity", "price"),
    track=("order_id", "product_id", "quantity", "price"),
    entity="order_detail",
)

# Parents before children: the order in which the loader lands and upserts.
SOURCE_TABLES: tuple[TableSpec, ...] = (CATEGORY, SUBCATEGORY, CUSTOMER, ORDERS, PRODUCT, ORDER_DETAIL)
SOURCES = {t.name: t for t in SOURCE_TABLES}

# The customer dimension narrows these texts to 100 characters.
DIM_CUSTOMER_LIMITS: tuple[tuple[str, int], ...] = (
    ("first_name", 100),
    ("last_name", 100),
    ("email", 100),
    ("address", 100),
)

DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    columns=(
        ("customer_id", TEXT),
        ("customer_nk", BIGINT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("email", TEXT),
        ("phone", TEXT),
        ("address", TEXT),
    ),
    key="customer_id",
    limits=DIM_CUSTOMER_LIMITS,
    update=("customer_nk", "first_name", "last_name", "email", "phone", "address"),
    track=("customer_nk", "first_name", "last_name", "email", "phone", "address"),
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    columns=(
        ("product_id", TEXT),
        ("product_nk", TEXT),
        ("name", TEXT),
        ("price", MONEY),
        ("stock", INT),
        ("category_name", TEXT),
        ("category_desc", TEXT),
        ("subcategory_name", TEXT),
        ("subcategory_desc", TEXT),
    ),
    key="product_id",
    update=(
        "product_nk",
        "name",
        "price",
        "stock",
        "category_name",
        "category_desc",
        "subcategory_name",
        "subcategory_desc",
    ),
    track=(
        "product_nk",
        "name",
        "price",
        "stock",
        "category_name",
        "category_desc",
        "subcategory_name",
        "subcategory_desc",
    ),
)

FCT_ORDER = TableSpec(
    name="fct_order",
    columns=(
        ("order_id", TEXT),
        ("product_id", TEXT),
        ("customer_id", TEXT),
        ("date_id", INT),
        ("quantity", INT),
        ("status", TEXT),
    ),
    key="order_id",
    update=("product_id", "customer_id", "date_id", "quantity", "status"),
    # Only these two move updated_at; new dimension keys or dates do not.
    track=("quantity", "status"),
)

STAR_TABLES: tuple[TableSpec, ...] = (DIM_CUSTOMER, DIM_PRODUCT, FCT_ORDER)

RUN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", TS, True),
        T.StructField("task", TEXT, True),
        T.StructField("status", TEXT, True),
        T.StructField("execution_time", T.DoubleType(), True),
    ]
)
STAGES = ("Extract", "Load", "Transform")
