"""Transforms for product images: decode uploads, build object keys and resolve URLs to objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    translate,
    unbase64,
    when,
)

from comanda.functions.rules import first_matching_rule, mask_columns_unless, map_value
from comanda.functions.text import (
    first_non_empty,
    matches,
    trim_to_null,
    trim_whitespace,
)
from comanda.operators.keyed import lookup_join
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize
from comanda.sources.tables import PRODUCTS
from comanda.transforms.requests import get_body_string, parse_requests

# Stored extension for each accepted file type, and MIME type for each extension.
EXTENSIONS = {"png": "png", "jpg": "jpg", "jpeg": "jpg"}
CONTENT_TYPES = {"png": "image/png", "jpg": "image/jpeg"}

ASSET_METADATA_COLUMNS = ("object_key", "content_type", "size_bytes", "sha256")


def with_images(requests: DataFrame) -> DataFrame:
    """Add each request's decoded image ``content`` and metadata, or an ``image_fault`` code."""
    file_type = regexp_replace(
        lower(trim_whitespace(get_body_string("file_type"))), "^image/", ""
    )
    slug = btrim(
        regexp_replace(get_body_string("nombre"), r"[^\p{L}\p{N}]", "-"), lit("-")
    )
    uploads = with_columns_no_pushdown(
        requests,
        encoded=get_body_string("imagen_b64"),
        extension=map_value(file_type, EXTENSIONS),
        stem=concat(
            trim_whitespace(get_body_string("local_id")), lit("-"), lower(slug)
        ),
    )
    uploads = with_columns_no_pushdown(
        uploads, payload=regexp_replace("encoded", "^data:[^,]*;base64,", "")
    )

    # Spark's base64 decoder accepts whitespace and missing padding, so validate the format first.
    payload = col("payload")
    is_base64 = (octet_length(payload) % 4 == 0) & matches(
        payload, "[A-Za-z0-9+/]*+={0,2}"
    )
    error_code = first_matching_rule(
        {
            "no_image": trim_to_null(col("encoded")).isNull(),
            "bad_file_type": col("extension").isNull(),
            "bad_base64": col("content").isNull(),
        }
    )
    return with_columns_no_pushdown(
        uploads, content=when(is_base64, unbase64(payload))
    ).select(
        *requests.columns,
        error_code.alias("image_fault"),
        concat("stem", lit("."), "extension").alias("object_key"),
        map_value(col("extension"), CONTENT_TYPES).alias("content_type"),
        octet_length("content").cast("long").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        "content",
    )


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload's ``request_id`` per object key, without shuffling image content."""
    return (
        uploads.groupBy("object_key")
        .agg(F.max("turn").alias("turn"))
        .select("turn.request_id")
    )


def build_asset_table(uploads: DataFrame) -> DataFrame:
    """Deduplicate decoded ``uploads``, keeping the latest image for each object key."""
    latest = uploads.join(_get_latest_uploads(uploads), "request_id", "left_semi")
    return latest.select(*ASSET_METADATA_COLUMNS, "content")


def evaluate_uploads(requests: DataFrame) -> DataFrame:
    """Return the upload outcome of each product request that has a store ID and a product name."""
    product_requests = parse_requests(requests, "product_create").filter(
        trim_to_null(get_body_string("local_id")).isNotNull()
        & trim_to_null(get_body_string("nombre")).isNotNull()
    )
    is_valid = col("image_fault").isNull()
    uploads = materialize(
        with_images(product_requests).select(
            "request_id",
            "image_fault",
            *mask_columns_unless(is_valid, *ASSET_METADATA_COLUMNS, "content"),
            "turn",
            *mask_columns_unless(~is_valid, "body"),
        )
    )
    latest = _get_latest_uploads(uploads.filter(is_valid)).withColumn(
        "fate", lit("stored")
    )
    outcome = coalesce("image_fault", "fate", lit("overwritten"))
    return uploads.join(latest, "request_id", "left").select(
        "request_id",
        outcome.alias("outcome"),
        *ASSET_METADATA_COLUMNS,
        "content",
        "turn",
        "body",
    )


def build_standard_urls(products: DataFrame, base_url: str) -> DataFrame:
    """Build each product's standard image URL under ``base_url`` and backfill missing URLs."""
    normalized_name = translate(lower("nombre"), "áéíóúñ ", "aeioun-")
    url = concat(lit(base_url), lower("local_id"), lit("/"), "slug", lit(".jpg"))
    return (
        products.withColumn(
            "slug", regexp_replace(normalized_name, r"[^\p{L}\p{N}_-]", "")
        )
        .withColumn("standard_url", url)
        .withColumn(
            "imagen_url", first_non_empty("imagen_url", "image_url", "standard_url")
        )
        .select(*PRODUCTS.key, "slug", "standard_url", "imagen_url")
    )


def parse_object_url(url: Column, default_bucket: str) -> Column:
    """Parse an image URL into ``bucket`` and ``object_key``; null or empty if it has none.

    Supports s3://, virtual-hosted-style and path-style URLs, and treats a bare path as a key in
    ``default_bucket``. Uses regexes because ``parse_url`` rejects keys that contain spaces.
    """
    url_pattern = r"^(s3|https?)://([^/?#]*)([^?#]*)"
    scheme, host, path = [
        regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    ]
    path_parts = [
        regexp_extract(path, r"(?s)^/([^/]*)/(.*)", group) for group in (1, 2)
    ]
    key = regexp_replace(path, "^/+", "")
    is_virtual_hosted = host.contains(".s3.") & (regexp_count(host, lit(r"\.")) >= 3)

    def build_location(bucket: Column, object_key: Column) -> Column:
        return struct(bucket.alias("bucket"), object_key.alias("object_key"))

    is_bare_key = (scheme == "") & url.contains("/") & (url == trim_whitespace(url))
    return (
        when(scheme == "s3", build_location(host, key))
        .when(is_virtual_hosted, build_location(substring_index(host, ".s3.", 1), key))
        .when(host.startswith("s3."), build_location(*path_parts))
        .when(is_bare_key, build_location(lit(default_bucket), url))
    )


def _with_object_location(products: DataFrame, default_bucket: str) -> DataFrame:
    urls = products.withColumn("url", first_non_empty("imagen_url", "image_url"))
    parsed = with_columns_no_pushdown(
        urls, object=parse_object_url(col("url"), default_bucket)
    )
    return parsed.select(*products.columns, "object.*")


def with_image_lost(
    products: DataFrame, manifest: DataFrame, default_bucket: str
) -> DataFrame:
    """Add ``image_lost``: whether the product references an object in the cleanup ``manifest``."""
    joined = lookup_join(
        _with_object_location(products, default_bucket),
        manifest,
        ["bucket", "object_key"],
    )
    return joined.select(*products.columns, col("found").alias("image_lost"))


def build_cleanup_manifest(
    products: DataFrame, deleted: DataFrame, default_bucket: str
) -> DataFrame:
    """List the objects referenced by ``deleted`` products, with remaining reference counts."""
    deleted_keys = (
        deleted.select(*PRODUCTS.key).distinct().withColumn("deleted", lit(True))
    )
    return (
        _with_object_location(products, default_bucket)
        .filter((col("bucket") != "") & (col("object_key") != ""))
        .join(deleted_keys, list(PRODUCTS.key), "left")
        .groupBy("bucket", "object_key")
        .agg(
            count("deleted").alias("deleted_products"),
            count_if(col("deleted").isNull()).alias("remaining_products"),
        )
        .filter(col("deleted_products") > 0)
    )
