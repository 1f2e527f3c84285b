"""Process catalog requests: product creation, updates, deletions, lookups and listings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    is_variant_null,
    lit,
    map_keys,
    size,
    try_element_at,
    when,
)

from comanda.functions import json_values
from comanda.functions.numbers import MONEY
from comanda.functions.rules import (
    any_null,
    first_matching_rule,
    holds,
    mask_columns_unless,
)
from comanda.functions.text import matches, trim_to_null, stable_uuid
from comanda.operators import keyed, paging
from comanda.operators.ordering import (
    lead_struct,
    position,
    lag_struct,
    with_window_measures,
)
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize, materialize_as_table
from comanda.sources.tables import PRODUCTS
from comanda.transforms.images import ASSET_METADATA_COLUMNS, with_images
from comanda.transforms.requests import (
    body_field,
    get_body_key_columns,
    get_body_string,
    has_missing_fields,
    can_manage_catalog,
    parse_requests,
)
from comanda.vocabulary import CATEGORIES

PRODUCT_KEY = PRODUCTS.key
REQUIRED_FIELDS = (
    "local_id",
    "nombre",
    "precio",
    "categoria",
    "stock",
    "imagen_b64",
    "file_type",
)
NEW_PRODUCT_COLUMNS = (
    "producto_id",
    "local_id",
    "nombre",
    "precio",
    "descripcion",
    "categoria",
    "stock",
)

# The parser for each field that an update may set.
PATCH_PARSERS = {
    "nombre": json_values.as_text,
    "descripcion": json_values.as_text,
    "categoria": json_values.as_text,
    "imagen_url": json_values.as_text,
    "precio": json_values.as_money,
    "stock": json_values.as_integer,
}
PATCH_FIELDS = tuple(PATCH_PARSERS)


def evaluate_new_products(
    requests: DataFrame,
    tokens: DataFrame,
    categories: Sequence[str] | DataFrame = CATEGORIES,
) -> DataFrame:
    """Return the outcome of each create request, with the product and its image if created.

    ``categories`` lists the allowed values, as a sequence or a DataFrame's ``categoria`` column.
    """
    price = body_field("precio")
    price_text = get_body_string("precio")
    quoted_price = when(
        matches(price_text, r"[0-9]+(\.[0-9]+)?"), price_text.try_cast(MONEY)
    )
    description = body_field("descripcion")
    parsed = with_columns_no_pushdown(
        with_images(parse_requests(requests, "product_create", tokens=tokens)),
        producto_id=stable_uuid(PRODUCTS.name, col("request_id")),
        local_id=trim_to_null(get_body_string("local_id")),
        nombre=trim_to_null(get_body_string("nombre")),
        precio=coalesce(json_values.as_money(price), quoted_price),
        descripcion=coalesce(json_values.as_text(description), lit("")),
        categoria=get_body_string("categoria"),
        stock=json_values.as_count(body_field("stock")),
    )
    if isinstance(categories, DataFrame):
        category_lookup = materialize_as_table(
            categories.select("categoria").distinct()
        )
        parsed = keyed.lookup_join(parsed, category_lookup, ["categoria"])
    else:
        parsed = parsed.withColumn("found", holds(col("categoria").isin(*categories)))
    outcome = first_matching_rule(
        {
            "denied": ~can_manage_catalog(),
            "missing_field": has_missing_fields(*REQUIRED_FIELDS),
            "bad_nombre": col("nombre").isNull(),
            "bad_local_id": col("local_id").isNull(),
            "bad_precio": col("precio").isNull() | (json_values.as_double(price) < 0),
            "bad_descripcion": json_values.kind_of(description) != "string",
            "bad_categoria": ~col("found"),
            "bad_stock": ~holds(col("stock") >= 0),
        },
        coalesce("image_fault", lit("created")),
    )
    is_created = col("outcome") == "created"
    return with_columns_no_pushdown(parsed, outcome=outcome).select(
        "request_id",
        "outcome",
        *mask_columns_unless(
            is_created, *NEW_PRODUCT_COLUMNS, *ASSET_METADATA_COLUMNS, "content"
        ),
        "turn",
        *mask_columns_unless(~is_created, "body"),
    )


def parse_patch_requests(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse product updates into ``set_<field>`` columns, with a ``refusal`` if rejected.

    Every field present is set, even to null. One unknown or mistyped field rejects the whole patch.
    """
    parsed = with_columns_no_pushdown(
        parse_requests(requests, "product_update", tokens=tokens).select(
            "*", *get_body_key_columns(*PRODUCT_KEY)
        ),
        **{name: parser(body_field(name)) for name, parser in PATCH_PARSERS.items()},
    )
    present_fields = array_except(map_keys("fields"), lit(list(PRODUCT_KEY)))
    is_present = {name: body_field(name).isNotNull() for name in PATCH_FIELDS}
    type_mismatches = [
        is_present[name] & col(name).isNull() & ~is_variant_null(body_field(name))
        for name in PATCH_FIELDS
    ]
    rejection_reason = first_matching_rule(
        {
            "denied": ~can_manage_catalog(),
            "missing_key": any_null(*PRODUCT_KEY),
            "empty_patch": size(present_fields) == 0,
            "unlisted_field": size(
                array_except(present_fields, lit(list(PATCH_FIELDS)))
            )
            > 0,
            "mistyped_field": reduce(or_, type_mismatches),
        }
    )
    assignments = [
        keyed.assignment(name, col(name), is_present[name]) for name in PATCH_FIELDS
    ]
    return with_columns_no_pushdown(parsed, refusal=rejection_reason).select(
        "request_id", "refusal", *PRODUCT_KEY, *assignments, "turn", "body"
    )


def evaluate_patches(
    requests: DataFrame, tokens: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the outcome of each product update, with its field assignments."""
    return keyed.validate_patches(
        products, parse_patch_requests(requests, tokens), PRODUCT_KEY
    )


def evaluate_deletions(
    requests: DataFrame, tokens: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the outcome of each product deletion, with the deleted row if it succeeded."""
    return keyed.validate_deletions(
        products, parse_deletion_requests(requests, tokens), PRODUCT_KEY
    )


def parse_deletion_requests(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse each deletion's product key, with a ``refusal`` if the caller is not authorized."""
    return parse_requests(requests, "product_delete", tokens=tokens).select(
        "request_id",
        when(~can_manage_catalog(), "denied").alias("refusal"),
        *get_body_key_columns(*PRODUCT_KEY),
        "turn",
        "body",
    )


def to_product_rows(new_products: DataFrame, bucket: str) -> DataFrame:
    """Add each accepted new product's S3 image URL in ``bucket``."""
    return new_products.withColumn(
        "imagen_url", concat(lit(f"s3://{bucket}/"), "object_key")
    )


def reject_patches_after_deletion(
    patches: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Mark accepted ``patches`` as ``not_found`` if they follow their product's deletion."""
    joined = keyed.lookup_join(
        patches, deletions, PRODUCT_KEY, col("turn").alias("deleted_in")
    )
    is_after_deletion = (col("outcome") == "updated") & (
        col("turn") > col("deleted_in")
    )
    outcome = when(is_after_deletion, "not_found").otherwise(col("outcome"))
    return joined.withColumn("outcome", outcome).select(*patches.columns)


def collect_price_points(products: DataFrame, patches: DataFrame) -> DataFrame:
    """Return each product's stored price, with a null ``turn``, and its accepted price updates."""
    updates = patches.filter(
        (col("outcome") == "updated") & col("set_precio").isNotNull()
    )
    return products.select(*PRODUCT_KEY, "precio").unionByName(
        updates.select(*PRODUCT_KEY, "turn", col("set_precio.value").alias("precio")),
        allowMissingColumns=True,
    )


def build_price_versions(prices: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from ``collect_price_points`` output, skipping no-op updates."""
    with_previous = with_window_measures(
        materialize(prices), PRODUCT_KEY, ["turn"], before=lag_struct("precio")
    )
    is_changed = col("before").isNull() | ~col("before.precio").eqNullSafe(
        col("precio")
    )
    changes = materialize(with_previous.filter(is_changed).drop("before"))
    return with_window_measures(
        changes, PRODUCT_KEY, ["turn"], number=position(), next=lead_struct("turn")
    ).select(
        *PRODUCT_KEY,
        (col("number") - 1).alias("version"),
        "precio",
        col("turn.ts").alias("valid_from"),
        col("next.turn.ts").alias("valid_to"),
    )


def build_lookup_responses(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Build the response to each request for a single product by its full key."""
    output_cols = ("nombre", "precio", "categoria", "stock")
    lookups = parse_requests(requests, "product_get").select(
        "request_id", *get_body_key_columns(*PRODUCT_KEY)
    )
    outcome = first_matching_rule(
        {"missing_key": any_null(*PRODUCT_KEY), "not_found": ~col("found")}, "found"
    )
    return keyed.lookup_join(lookups, products, PRODUCT_KEY, *output_cols).select(
        "request_id", outcome.alias("outcome"), *PRODUCT_KEY, *output_cols
    )


def _parse_listing_requests(requests: DataFrame) -> DataFrame:
    has_store = col("local_id").isNotNull()

    def parse_count(name: str) -> Column:
        return json_values.as_count(body_field(name))

    return (
        parse_requests(requests, "product_list")
        .select(
            "request_id",
            "fields",
            *get_body_key_columns("local_id", "categoria", "after"),
        )
        .withColumns(
            {
                "outcome": when(has_store, "ok").otherwise("missing_store"),
                "page": when(
                    has_store, paging.resolve_page_number(parse_count("page"))
                ),
                "size": when(has_store, paging.resolve_page_size(parse_count("size"))),
            }
        )
        .drop("fields")
    )


def build_offset_listings(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Build the response to each offset-paginated request for a store's catalog."""
    pages = paging.paginate_by_offset(
        _parse_listing_requests(requests).filter(col("after").isNull()),
        products,
        filters=["local_id", "categoria"],
        order=["producto_id"],
        label=col("producto_id"),
    )
    ids = array_join("items", ",").alias("producto_ids")
    return pages.select(
        "request_id", "outcome", "page", "size", "total_items", "total_pages", ids
    )


def build_keyset_listings(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Build the response to each keyset-paginated request, using ``after`` as the cursor."""
    parsed = _parse_listing_requests(requests).filter(col("after").isNotNull())
    return paging.paginate_by_keyset(
        parsed, products, ["local_id", "categoria"], "producto_id"
    ).select(
        "request_id",
        "outcome",
        "size",
        array_join("items", ",").alias("producto_ids"),
        try_element_at("items", lit(-1)).alias("next_after"),
    )
