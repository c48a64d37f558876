"""Schema definitions for the order database and the feeds derived from it."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
MONEY_SUM = DecimalType(29, 4)
LINE_AMOUNT = DecimalType(38, 6)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_HEADER = build_schema(
    sales_order_id=ID,
    revision_number=IntegerType(),
    order_date=TIME,
    due_date=TIME,
    ship_date=TIME,
    status=IntegerType(),
    online_order_flag=BooleanType(),
    sales_order_number=TEXT,
    purchase_order_number=TEXT,
    account_number=TEXT,
    customer_id=ID,
    sales_person_id=ID,
    territory_id=ID,
    bill_to_address_id=ID,
    ship_to_address_id=ID,
    ship_method_id=ID,
    currency_rate_id=ID,
    sub_total=MONEY,
    tax_amt=MONEY,
    freight=MONEY,
    total_due=MONEY,
    order_comment=TEXT,
    modified_date=TIME,
)

ORDER_DETAIL = build_schema(
    sales_order_detail_id=ID,
    sales_order_id=ID,
    carrier_tracking_number=TEXT,
    order_qty=ShortType(),
    product_id=ID,
    unit_price=MONEY,
    unit_price_discount=DecimalType(19, 4),
    line_total=LINE_AMOUNT,
    modified_date=TIME,
)

SALES_CUSTOMER = build_schema(
    customer_id=ID,
    person_id=ID,
    store_id=ID,
    territory_id=ID,
    account_number=TEXT,
    modified_date=TIME,
)

PRODUCT = build_schema(
    product_id=ID,
    name=TEXT,
    product_number=TEXT,
    product_subcategory_id=ID,
    standard_cost=MONEY,
    list_price=MONEY,
    modified_date=TIME,
)

PRODUCT_SUBCATEGORY = build_schema(
    product_subcategory_id=ID, name=TEXT, product_category_id=ID, modified_date=TIME
)

PRODUCT_CATEGORY = build_schema(product_category_id=ID, name=TEXT, modified_date=TIME)

PRODUCT_INVENTORY = build_schema(
    product_id=ID,
    location_id=ID,
    shelf=TEXT,
    quantity=IntegerType(),
    modified_date=TIME,
)

# A nightly extract contains full rows for new and updated orders, plus the extraction timestamp.
ORDER_EXTRACT = StructType([*ORDER_HEADER, StructField("extracted_at", TIME)])

# The unparsed lines of a CSV export.
TEXT_LINES = build_schema(line_id=ID, file_name=TEXT, line_text=TEXT)

SCHEMAS_BY_TABLE = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "sales_customer": SALES_CUSTOMER,
    "product": PRODUCT,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "product_inventory": PRODUCT_INVENTORY,
    "order_header_changes": ORDER_EXTRACT,
    "order_header_csv": TEXT_LINES,
    "order_detail_csv": TEXT_LINES,
    "product_csv": TEXT_LINES,
}

CATALOGUE_TABLES = ("product", "product_subcategory", "product_category")
SALES_VIEW_TABLES = ("order_header", "order_detail", *CATALOGUE_TABLES)
CORE_TABLES = (*SALES_VIEW_TABLES, "sales_customer")


def order_header_schema(*column_names: str) -> StructType:
    """Return the order header schema projected to the given columns."""
    return StructType([ORDER_HEADER[name] for name in column_names])


def order_detail_schema(*column_names: str) -> StructType:
    """Return the order detail schema projected to the given columns."""
    return StructType([ORDER_DETAIL[name] for name in column_names])
