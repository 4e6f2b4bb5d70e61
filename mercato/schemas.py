"""Table names, natural keys and declared column types of the three layers."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw (bronze) tables as delivered, in pipeline order.
BRONZE_TABLES = (
    "customers_info",
    "geolocation_data",
    "sellers_info",
    "category_translation",
    "products_info",
    "orders_info",
    "order_items",
    "order_payments",
    "order_reviews",
)

# Natural key of each raw table; geolocation pings have none.
NATURAL_KEYS: dict[str, tuple[str, ...] | None] = {
    "customers_info": ("customer_id",),
    "geolocation_data": None,
    "sellers_info": ("seller_id",),
    "category_translation": ("product_category_name",),
    "products_info": ("product_id",),
    "orders_info": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
}

# Silver table built from each raw table.
SILVER_OF = {
    "customers_info": "customers",
    "geolocation_data": "geolocation",
    "sellers_info": "sellers",
    "category_translation": "translation",
    "products_info": "products",
    "orders_info": "orders",
    "order_items": "order_items",
    "order_payments": "payments",
    "order_reviews": "reviews",
}
SILVER_TABLES = tuple(SILVER_OF.values())
GOLD_TABLES = ("dim_customers", "dim_products", "dim_sellers", "fact_orders", "fact_order_items")

# Raw text timestamp columns per raw table.
TEXT_TIMESTAMPS = {
    "orders_info": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

# Declared bronze types, as DDL. Codes (zips, ids) are text; money is decimal(18,2).
BRONZE_DDL = {
    "customers_info": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string",
    "geolocation_data": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string",
    "sellers_info": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "category_translation": "product_category_name string, product_category_name_english string",
    "products_info": "product_id string, product_category_name string, product_name_lenght int, "
    "product_description_lenght int, product_photos_qty int, product_weight_g double, "
    "product_length_cm double, product_height_cm double, product_width_cm double",
    "orders_info": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date string, price decimal(18,2), freight_value decimal(18,2)",
    "order_payments": "order_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value decimal(18,2)",
    "order_reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
    "review_comment_message string, review_creation_date string, review_answer_timestamp string",
}


# Declared silver types, for silver tables that are taken over from CSV files.
SILVER_DDL = {
    "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
    "customer_state string, is_repeat_customer boolean",
    "geolocation": "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    "geolocation_city string, geolocation_state string",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "translation": "product_category_name string, product_category_name_english string",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)",
    "products": "product_id string, product_category_name string, product_name_length int, "
    "product_description_length int, product_photos_qty int, product_weight_g double, product_length_cm double, "
    "product_height_cm double, product_width_cm double, missing_listing_info boolean",
    "orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
    "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, status_date_inconsistent boolean",
    "payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, "
    "payment_value decimal(18,2), installments_corrected boolean",
    "reviews": "review_id string, order_id string, review_score int, review_comment_title string, "
    "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, "
    "order_has_multiple_reviews boolean, has_comment boolean",
}


def silver_schema(name: str) -> StructType:
    return StructType.fromDDL(SILVER_DDL[name])


def bronze_schema(name: str) -> StructType:
    return StructType.fromDDL(BRONZE_DDL[name])
