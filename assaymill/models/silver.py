"""Silver layer: one current row per record, cleaned where safe and otherwise labelled as rejected.

Each ``label_*`` function returns both valid and invalid rows, plus any extra input columns listed
in ``also``. Accepted rows are published to silver and the rest are quarantined, so the two outputs
stay consistent. Deduplication runs before validation: if the latest version is invalid, the record
is rejected instead of falling back to a valid but stale version.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    concat_ws,
    date_add,
    expr,
    isnotnull,
    struct,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from assaymill.functions.countries import country_code
from assaymill.functions.digits import pack_integers, unpack_integers
from assaymill.functions.documents import (
    length_at,
    quote_json_numbers,
    scalar_at,
    text_at,
)
from assaymill.functions.literals import moment
from assaymill.functions.parsing import to_whole_number
from assaymill.functions.reuse import evaluate_once, reusable
from assaymill.functions.text import (
    blank_as_null,
    normalize_to_allowed,
    default_if_blank,
    trim_and_lower,
    is_valid_email,
    repaired_email,
    title_case,
)
from assaymill.models.bronze import with_payload
from assaymill.operators.dedupe import keep_greatest
from assaymill.operators.gate import accepted, label_failures, build_quarantine_entries
from assaymill.operators.joins import flag_matches
from assaymill.operators.sieve import apply_to_matches, find_duplicate_values
from assaymill.operators.stack import union_by_name

# Known sales channels, and the fallback values for an unknown channel and a missing category.
KNOWN_CHANNELS = ("web", "app", "store")
OTHER_CHANNEL = "other"
CHANNELS = (*KNOWN_CHANNELS, OTHER_CHANNEL)
DEFAULT_CATEGORY = "Uncategorized"

# Deduplication keeps the version that ranks highest by these columns. The columns after the
# timestamps are tie-breakers, so the result never depends on row order.
CUSTOMER_RANK_COLUMNS = (
    "source_updated_at",
    "_loaded_at",
    "first_name",
    "last_name",
    "email",
    "country",
    "signup_date",
)
PRODUCT_RANK_COLUMNS = ("source_updated_at", "product_name", "category", "unit_price")
ORDER_RANK_COLUMNS = ("order_ts", "_loaded_at", "payload_text", "customer_id")

# Rejection reasons and their conditions. The first matching rule sets the reason.
CUSTOMER_REJECTION_RULES = {
    "missing_customer_id": "customer_id IS NULL",
    "unparseable_signup_date": "signup_date IS NULL",
}
PRODUCT_REJECTION_RULES = {
    "missing_product_id": "product_id IS NULL",
    "missing_product_name": "product_name IS NULL OR product_name = ''",
    "missing_unit_price": "unit_price IS NULL",
    "non_positive_unit_price": "unit_price <= 0",
}
ORDER_REJECTION_RULES = {
    "missing_order_id": "order_id IS NULL",
    "unparseable_order_ts": "order_ts IS NULL",
    "malformed_json_payload": "NOT payload_ok",
    "future_dated_order": "order_date > last_credible_day",
    "unknown_customer": "NOT customer_known",
}
LINE_REJECTION_RULES = {
    "missing_product_id": "product_id IS NULL",
    "missing_quantity": "quantity IS NULL",
    "non_positive_quantity": "quantity <= 0",
    "unknown_or_unpriced_product": "NOT product_known",
}

# Output columns of the silver tables.
CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "has_valid_email",
    "country_code",
    "signup_date",
    "source_updated_at",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "unit_price",
    "source_updated_at",
)
ORDER_HEADER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "order_date",
    "order_channel",
    "order_device",
    "promo_applied",
    "promo_code",
)
ORDER_COLUMNS = (*ORDER_HEADER_COLUMNS, "payload_item_count")
LINE_KEY = ("order_id", "line_number")
LINE_COLUMNS = (*LINE_KEY, "product_id", "quantity", "order_ts")
LOAD_COLUMNS = ("_loaded_at", "_batch_id")
# The columns needed to revalidate an order without its payload.
UNPACKED_SCHEMA = (
    "order_id bigint, customer_id bigint, order_ts timestamp_ntz, order_date date,"
    " order_channel string, order_device string, promo_applied boolean, promo_code string,"
    " payload_item_count int, _loaded_at timestamp_ntz, _batch_id string,"
    " items array<struct<product_id:bigint,quantity:bigint>>, payload_ok boolean"
)
UNPACKED_COLUMNS = tuple(column.split()[0] for column in UNPACKED_SCHEMA.split(", "))

# Source table and key columns for each entity type in the quarantine.
ENTITIES = {
    "customer": ("int_customers_cleaned", ("customer_id",)),
    "product": ("int_products_cleaned", ("product_id",)),
    "order": ("int_orders_cleaned", ("order_id",)),
    "order_item": ("int_order_items_cleaned", LINE_KEY),
}


def get_latest_customers(bronze_customers: DataFrame) -> DataFrame:
    """Return the latest version of each customer, before cleaning."""
    return keep_greatest(bronze_customers, ["customer_id"], CUSTOMER_RANK_COLUMNS)


def label_customers(latest_customers: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Clean and validate customers. An invalid email is blanked and flagged, not rejected."""
    cleaned = latest_customers.withColumns(
        {
            "first_name": title_case("first_name"),
            "last_name": title_case("last_name"),
            "email": repaired_email("email"),
            "has_valid_email": is_valid_email("email"),
            "country_code": country_code("country"),
        }
    )
    customers = cleaned.selectExpr(*CUSTOMER_COLUMNS, *LOAD_COLUMNS, *also)
    return label_failures(customers, CUSTOMER_REJECTION_RULES)


def label_products(bronze_products: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deduplicate products within each extract, clean name and category, then validate."""
    latest_products = keep_greatest(
        bronze_products, ["product_id", "_loaded_at"], PRODUCT_RANK_COLUMNS
    )
    cleaned = latest_products.withColumns(
        {
            "product_name": trim("product_name"),
            "category": default_if_blank("category", DEFAULT_CATEGORY),
        }
    )
    products = cleaned.selectExpr(*PRODUCT_COLUMNS, *LOAD_COLUMNS, *also)
    return label_failures(products, PRODUCT_REJECTION_RULES)


def raw_channel() -> Column:
    """Extract the channel from a bronze order payload without normalizing it."""
    return text_at("payload", "payload_text", "$.channel")


def raw_promo_flag() -> Column:
    """Extract the promo flag from a bronze order payload, or null if it is missing."""
    return scalar_at("payload", "$.promo.applied") == "true"


def raw_promo_code() -> Column:
    """Extract the promo code from a bronze order payload, or null if it is missing or blank."""
    return blank_as_null(text_at("payload", "payload_text", "$.promo.code"))


@reusable
def sent_items() -> Column:
    """Parse payload items into typed ``product_id`` and ``quantity``, or null if not an array."""

    def extract_items(payload: Column | str) -> Column:
        return try_variant_get(
            payload, "$.items", "array<struct<product_id:string,qty:string>>"
        )

    def restore_precision(items: Column) -> Column:
        # A number parsed as floating point has a decimal point, which is rare in other values.
        has_decimal_point = concat_ws("", items.product_id, items.qty).contains(".")
        exact_items = extract_items(try_parse_json(quote_json_numbers("payload_text")))
        return when(has_decimal_point, exact_items).otherwise(items)

    return transform(
        evaluate_once(extract_items("payload"), restore_precision),
        lambda item: struct(
            to_whole_number(item.product_id).alias("product_id"),
            to_whole_number(item.qty).alias("quantity"),
        ),
    )


def get_latest_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order. The input may contain replayed duplicates.

    Only potential duplicates are shuffled, and their parsed payload is dropped beforehand.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        latest = keep_greatest(df.drop("payload"), ["order_id"], ORDER_RANK_COLUMNS)
        return with_payload(latest) if "payload" in df.columns else latest

    return apply_to_matches(
        versions, find_duplicate_values(versions, "order_id"), "order_id", deduplicate
    )


def unpack_orders(versions: DataFrame) -> DataFrame:
    """Extract payload fields into columns, with the order lines in the ``items`` array.

    Unknown channels map to ``other`` so that revenue from a new sales channel is still reported.
    ``promo_applied`` is true only if the order also has a promo code.
    """
    # Spark pushes down filters on derived columns by repeating the JSON parse in the predicate.
    # A single-row explode blocks that pushdown.
    parsed = with_payload(versions).withColumn(
        "payload", expr("explode(array(payload))")
    )
    channel = normalize_to_allowed(
        scalar_at("payload", "$.channel"), KNOWN_CHANNELS, OTHER_CHANNEL
    )
    unpacked = parsed.withColumns(
        {
            "order_date": expr("CAST(order_ts AS date)"),
            "payload_ok": isnotnull("payload"),
            "order_channel": channel,
            "order_device": trim_and_lower(
                text_at("payload", "payload_text", "$.device")
            ),
            "promo_applied": raw_promo_flag(),
            "promo_code": raw_promo_code(),
            "payload_item_count": length_at("payload", "$.items"),
            "items": sent_items(),
        }
    )
    has_valid_promo = expr("promo_applied IS TRUE AND promo_code IS NOT NULL")
    return unpacked.drop("payload").withColumn("promo_applied", has_valid_promo)


def unpack_latest_orders(versions: DataFrame) -> DataFrame:
    """Unpack the latest version of each order without shuffling parsed payloads."""
    return unpack_orders(get_latest_orders(versions))


def upsert_latest_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one complete load into the ``existing`` unpacked orders, keeping the latest versions.

    Only the ``incoming`` payloads are parsed. Different loads never share a load time, so the
    payload text, which breaks ties within a load, is not needed to compare versions across loads.
    """
    versions = [existing, unpack_latest_orders(incoming)]
    unpacked = union_by_name(df.selectExpr(*UNPACKED_COLUMNS) for df in versions)
    return keep_greatest(unpacked, ["order_id"], ["order_ts", "_loaded_at"])


def label_order_failures(
    orders: DataFrame, run_date: Column, tolerance_days: int
) -> DataFrame:
    """Apply the rejection rules to unpacked orders that already have ``customer_known``."""
    with_cutoff = orders.withColumn(
        "last_credible_day", date_add(run_date, tolerance_days)
    )
    return label_failures(with_cutoff, ORDER_REJECTION_RULES).drop(
        "last_credible_day", "customer_known"
    )


def label_orders(
    unpacked: DataFrame,
    silver_customers: DataFrame,
    run_date: date,
    tolerance_days: int,
    also: Sequence[str] = (),
) -> DataFrame:
    """Validate unpacked orders against accepted customers, passing through the ``also`` columns."""
    orders = unpacked.selectExpr(*UNPACKED_COLUMNS, *also)
    flagged = flag_matches(orders, silver_customers, "customer_id", "customer_known")
    return label_order_failures(flagged, moment(run_date), tolerance_days)


def pack_items(orders: DataFrame) -> DataFrame:
    """Pack ``items`` to reduce shuffle size: all product ids first, then all quantities."""
    numbers = concat("items.product_id", "items.quantity")
    return orders.withColumn("items", pack_integers(numbers))


def unpack_items(orders: DataFrame) -> DataFrame:
    """Restore the ``items`` array encoded by ``pack_items``."""
    item_count = expr("int(array_size(items) div 2)")
    items = arrays_zip(
        F.slice("items", 1, item_count).alias("product_id"),
        F.slice("items", item_count + 1, item_count).alias("quantity"),
    )
    return orders.withColumn("items", unpack_integers("items")).withColumn(
        "items", items
    )


def explode_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``items`` into one row per line, numbered from 0, keeping the other order columns.

    With ``keep_empty``, an order without items produces one row with null line columns.
    """
    # With a non-outer explode, Spark infers a non-empty filter that extracts the items again.
    exploded = orders.selectExpr("*", "posexplode_outer(items) AS (line_number, item)")
    if not keep_empty:
        exploded = exploded.filter("line_number IS NOT NULL")
    return exploded.selectExpr("*", "item.*").drop("items", "item")


def get_accepted_order_lines(labelled_orders: DataFrame) -> DataFrame:
    """Return the lines of accepted orders.

    Lines include the order header columns, so the fact table avoids joining the two largest tables.
    """
    return explode_lines(
        accepted(labelled_orders).selectExpr(
            *ORDER_HEADER_COLUMNS, *LOAD_COLUMNS, "items"
        )
    )


def label_lines(labelled_orders: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Validate the lines of accepted orders against the current catalog."""
    lines = get_accepted_order_lines(labelled_orders)
    flagged = flag_matches(lines, silver_products, "product_id", "product_known")
    return label_failures(flagged, LINE_REJECTION_RULES).drop("product_known")


def build_quarantine(labelled_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected records of every entity into one quarantine DataFrame."""
    return union_by_name(
        build_quarantine_entries(df, entity, *ENTITIES[entity])
        for entity, df in labelled_by_entity.items()
    )
