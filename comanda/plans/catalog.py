"""Jobs that maintain and serve the product catalog and its images."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from comanda.operators import keyed
from comanda.plans.ledger import write_decisions
from comanda.sources.folders import resolve_output_folder
from comanda.sources.runs import resumable
from comanda.sources.tables import PRODUCTS, REQUESTS, TOKENS, read_tables
from comanda.transforms import catalog, images
from comanda.vocabulary import CATEGORIES

IMAGE_BUCKET = "fotos-carta"
IMAGE_BASE_URL = "https://cdn.tienda.example/productos/"


@resumable(REQUESTS, TOKENS, PRODUCTS)
def product_intake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    bucket: str = IMAGE_BUCKET,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Validate requests for new products, store their images and add them to the catalog."""
    folder = resolve_output_folder(spark, out, "product_intake")
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    ledger = write_decisions(
        folder, catalog.evaluate_new_products(requests, tokens, categories), "created"
    )
    (folder / "assets").save(images.build_asset_table(ledger.accepted))
    new_products = catalog.to_product_rows(ledger.accepted, bucket)
    folder.save_table(
        PRODUCTS, keyed.insert_if_absent(products, new_products, PRODUCTS.key)
    )
    return ledger.outcomes(*catalog.NEW_PRODUCT_COLUMNS, "object_key")


@resumable(REQUESTS)
def product_image_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode uploaded images into a binary asset table with one row per object key."""
    folder = resolve_output_folder(spark, out, "product_image_ingest")
    uploads = images.evaluate_uploads(REQUESTS.read(spark, data_dir))
    ledger = write_decisions(folder, uploads.drop("content"), "stored", "overwritten")
    stored_uploads = uploads.filter(col("outcome") == "stored")
    (folder / "assets").save(
        stored_uploads.select(*images.ASSET_METADATA_COLUMNS, "content")
    )
    return ledger.outcomes(*images.ASSET_METADATA_COLUMNS)


@resumable(REQUESTS, TOKENS, PRODUCTS)
def product_patch_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the logged product updates to the catalog, field by field and in time order."""
    folder = resolve_output_folder(spark, out, "product_patch_merge")
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    patches = write_decisions(
        folder, catalog.evaluate_patches(requests, tokens, products), "updated"
    ).accepted
    patched = keyed.apply_patches(products, patches, PRODUCTS.key, catalog.PATCH_FIELDS)
    with_counts = keyed.with_patch_counts(
        folder.save_table(PRODUCTS, patched), patches, PRODUCTS.key
    )
    last_patched_at = col("last_turn.ts").alias("last_patched_at")
    return with_counts.select(
        *PRODUCTS.key, *catalog.PATCH_FIELDS, "patches_applied", last_patched_at
    )


@resumable(REQUESTS, TOKENS, PRODUCTS)
def product_deletion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply product deletion requests, writing the remaining catalog and the deleted rows."""
    folder = resolve_output_folder(spark, out, "product_deletion")
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    ledger = write_decisions(
        folder, catalog.evaluate_deletions(requests, tokens, products), "deleted"
    )
    (folder / "deleted").save(ledger.accepted.select(*products.columns))
    folder.save_table(
        PRODUCTS, keyed.delete_by_keys(products, ledger.accepted, PRODUCTS.key)
    )
    return ledger.outcomes(*PRODUCTS.key, "nombre", "precio", "stock")


@resumable(REQUESTS, TOKENS, PRODUCTS)
def asset_cleanup_manifest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    bucket: str = IMAGE_BUCKET,
) -> DataFrame:
    """List the images of deleted products and how many products still use each. Deletes nothing."""
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    valid_deletions = catalog.parse_deletion_requests(requests, tokens).filter(
        col("refusal").isNull()
    )
    manifest = images.build_cleanup_manifest(products, valid_deletions, bucket)
    return (
        resolve_output_folder(spark, out, "asset_cleanup_manifest") / "manifest"
    ).save(manifest)


@resumable(REQUESTS, TOKENS, PRODUCTS)
def catalog_flow_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    bucket: str = IMAGE_BUCKET,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Apply all product creations, updates and deletions in time order and return the catalog.

    New products must be in one of ``categories``, by default those of the stored catalog. Deleting
    a product removes its image even if other products share it; those are flagged ``image_lost``.
    """
    folder = resolve_output_folder(spark, out, "catalog_flow_end_to_end")
    key = PRODUCTS.key
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    creations = catalog.evaluate_new_products(requests, tokens, categories or products)
    created = write_decisions(folder / "creations", creations, "created").accepted
    deletions = catalog.evaluate_deletions(requests, tokens, products)
    deleted = write_decisions(folder / "deletions", deletions, "deleted").accepted
    updates = catalog.evaluate_patches(requests, tokens, products)
    updates = catalog.reject_patches_after_deletion(updates, deleted)
    patches = write_decisions(folder / "updates", updates, "updated").accepted

    patched = keyed.apply_patches(products, patches, key, catalog.PATCH_FIELDS)
    remaining = keyed.delete_by_keys(patched, deleted, key)
    (folder / "assets").save(images.build_asset_table(created))
    manifest = (folder / "manifest").save(
        images.build_cleanup_manifest(patched, deleted, bucket)
    )
    new_products = catalog.to_product_rows(created, bucket)
    folder.save_table(PRODUCTS, keyed.insert_if_absent(remaining, new_products, key))

    output_columns = ("nombre", "categoria", "precio", "stock")
    created_output = created.drop("producto_id").withColumn("image_lost", lit(False))
    return (
        images.with_image_lost(remaining, manifest, bucket)
        .unionByName(created_output, allowMissingColumns=True)
        .select(*key, "request_id", *output_columns, "object_key", "image_lost")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with the validity interval of each price."""
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    patches = catalog.evaluate_patches(requests, tokens, products)
    return catalog.build_price_versions(catalog.collect_price_points(products, patches))


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged single-product lookup."""
    return catalog.build_lookup_responses(
        *read_tables(spark, data_dir, REQUESTS, PRODUCTS)
    )


def product_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged catalog request that uses offset pagination."""
    return catalog.build_offset_listings(
        *read_tables(spark, data_dir, REQUESTS, PRODUCTS)
    )


def product_keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged catalog request that uses keyset pagination."""
    return catalog.build_keyset_listings(
        *read_tables(spark, data_dir, REQUESTS, PRODUCTS)
    )


def catalog_image_urls(
    spark: SparkSession, data_dir: str, base_url: str = IMAGE_BASE_URL
) -> DataFrame:
    """Build a standard image URL for every product, including those with no URL."""
    return images.build_standard_urls(PRODUCTS.read(spark, data_dir), base_url)
