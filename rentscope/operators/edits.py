"""Apply a change log of inserts, updates and deletes using aggregations instead of sequential replay.

An id's last delete discards all of its earlier state. The surviving document is therefore the stored one if the id
was never deleted, and otherwise the first insert after the last delete. Each field then takes its last update,
provided that update is later than the document. These few edits form the id's net edit, so no task ever holds the
full history of an id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from rentscope.operators.keyed import lookup, present_in
from rentscope.operators.listings import first_records

OPERATIONS = ("insert", "update", "delete")
EDITABLE_FIELDS = ("bedrooms", "bathrooms", "amount", "frequency")


def find_unknown_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct edits with an unsupported operation."""
    return edits.filter(~col("op").isin(*OPERATIONS)).distinct()


def apply_edits(
    listings: DataFrame, edits: DataFrame, first_record_id: int
) -> DataFrame:
    """Apply the edits in ``edited_at``, then ``edit_id`` order and return one listing document per id.

    Inserting an existing id and updating a missing id are no-ops. An inserted document's ``record_id`` is
    ``first_record_id`` plus its ``edit_id``.
    """
    last_changes = edits.groupBy("id").agg(*last_change_aggregates())
    net_edits = last_changes.join(
        find_surviving_inserts(edits, last_changes), "id", "left"
    )
    return apply_net_edits(listings, net_edits, first_record_id)


def last_change_aggregates() -> list[Column]:
    """Return aggregates for the order key of an id's last delete (``deleted``) and the last update of each field."""

    def last_update(name: str) -> Column:
        updates_field = (col("op") == "update") & col(name).isNotNull()
        return F.max(
            when(updates_field, struct(_edit_order_key(), col(name).alias("value")))
        ).alias(f"last_{name}")

    return [
        F.max(when(col("op") == "delete", _edit_order_key())).alias("deleted"),
        *map(last_update, EDITABLE_FIELDS),
    ]


def insert_struct() -> Column:
    """Return a struct of an insert's values that sorts by its order key (``moment``), or null for other operations."""
    return when(col("op") == "insert", struct(_edit_order_key(), *EDITABLE_FIELDS))


def find_surviving_inserts(edits: DataFrame, last_changes: DataFrame) -> DataFrame:
    """For each id in ``last_changes``, return the first insert after its last delete (if any) as ``inserted``."""
    inserts = (
        edits.filter(col("op") == "insert")
        .select("id", insert_struct().alias("inserted"))
        .distinct()
    )
    joined_df = lookup(
        inserts,
        last_changes.select("id", "deleted"),
        ["id"],
        salt_by="inserted",
        how="inner",
    )
    surviving_df = joined_df.filter(
        col("deleted").isNull() | (col("inserted.moment") > col("deleted"))
    )
    return surviving_df.groupBy("id").agg(F.min("inserted").alias("inserted"))


def apply_net_edits(
    listings: DataFrame, net_edits: DataFrame, first_record_id: int
) -> DataFrame:
    """Like ``apply_edits``, for edits already reduced by ``last_change_aggregates`` and ``find_surviving_inserts``."""
    price_type = listings.schema["price"].dataType
    insert = col("inserted")
    use_stored = col("record_id").isNotNull() & col("deleted").isNull()
    insert_fields = {
        "id": col("id"),
        "record_id": first_record_id + insert.moment.edit_id,
        "bedrooms": insert.bedrooms,
        "bathrooms": insert.bathrooms,
        "price": _price_struct(price_type, insert.amount, insert.frequency),
    }
    fields = {
        name: when(use_stored, col(name)).otherwise(insert_fields.get(name))
        for name in listings.columns
    }

    def apply_update(name: str, original: Column) -> Column:
        update = col(f"last_{name}")
        should_update = update.isNotNull() & (
            use_stored | (update.moment > insert.moment)
        )
        return when(should_update, update.value).otherwise(original)

    price = fields["price"]
    amount = apply_update("amount", price.amount)
    frequency = apply_update("frequency", price.frequency)
    fields |= {
        "bedrooms": apply_update("bedrooms", fields["bedrooms"]),
        "bathrooms": apply_update("bathrooms", fields["bathrooms"]),
        "price": coalesce(
            price.withField("amount", amount).withField("frequency", frequency),
            _price_struct(price_type, amount, frequency),
        ),
    }
    # Full documents are shuffled only once: the join reuses the partitioning by id from the deduplication.
    surviving_df = (
        first_records(listings)
        .join(net_edits, "id", "full")
        .filter(use_stored | insert.isNotNull())
    )
    return surviving_df.select(*(value.alias(name) for name, value in fields.items()))


def select_editable_fields(listings: DataFrame) -> DataFrame:
    """Select each document's id and its four editable fields."""
    return listings.select(
        "id", "bedrooms", "bathrooms", "price.amount", "price.frequency"
    )


def find_listing(listings: DataFrame, listing_id: int) -> DataFrame:
    """Return the first stored document for an id, if any. The filter is pushed down to the Parquet scan."""
    return first_records(listings.filter(col("id") == listing_id))


def find_listings(listings: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the first stored document and a ``found`` flag for each distinct ``id`` in a table of any size."""
    requested_ids = ids.select("id").distinct()
    documents = first_records(present_in(listings, requested_ids, ["id"]))
    return requested_ids.join(documents, "id", "left").withColumn(
        "found", col("record_id").isNotNull()
    )


def _edit_order_key() -> Column:
    return struct("edited_at", "edit_id").alias("moment")


def _price_struct(price_type: StructType, amount: Column, frequency: Column) -> Column:
    """Build a price struct with only the amount and frequency set, or null if both are null."""
    values = {"amount": amount, "frequency": frequency}
    fields = (
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in price_type
    )
    return when(amount.isNotNull() | frequency.isNotNull(), struct(*fields))
