"""Shard a corpus by proportional stratified interleaving, so each shard matches the overall stratum distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, struct, xxhash64

from tallymill.functions.names import quoted_col
from tallymill.operators.ranking import with_row_number
from tallymill.workspace import materialise


def assign_shards(
    docs: DataFrame, shards: int = 16, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot``, the row's consecutive position within its shard.

    Rows in each stratum are ordered by a seeded hash of ``doc_id``, and row k of n gets the fractional rank
    (k - 1/2) / n. All rows are sorted by that rank and split into shards whose row counts differ by at most one. Any
    range of slots then represents each stratum proportionally. Large strata are ranked across multiple tasks.

    Null is treated as a separate stratum. Texts and rows are not deduplicated; within a stratum, rows with the same or
    a null ``doc_id`` get consecutive ranks in nondeterministic order. With fewer rows than shards, some shards are
    empty. All columns pass through two sorts, which run eagerly. For wide rows, assign shards on ids and strata only,
    and use ``write_shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    # Wrapping in structs makes the stratum join null-safe and avoids name collisions between input and helper columns.
    rows = docs.select(
        struct(quoted_col(stratum).alias("name")).alias("stratum"),
        struct("*").alias("row"),
    )
    stratum_sizes = materialise(rows.groupBy("stratum").agg(count("*").alias("size")))
    total_rows = stratum_sizes.agg(F.sum("size")).first()[0] or 1

    hashed = rows.withColumns(
        {"draw": xxhash64(lit(seed), "row.doc_id"), "name": col("stratum.name")}
    )
    ranked = with_row_number(hashed, ["name"], ["draw", "row.doc_id"], "rank").join(
        stratum_sizes, "stratum"
    )
    fractional_ranks = ranked.select(
        ((col("rank") - 0.5) / col("size")).alias("fraction"), "draw", "name", "row"
    )
    interleaved = with_row_number(
        fractional_ranks, [], ["fraction", "draw", "name"], "place"
    )

    position = col("place") - 1
    shard = _integer_divide(position * shards, total_rows)
    slot = position - _integer_divide(shard * total_rows + shards - 1, shards)
    output_row = (
        col("row").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return interleaved.select(output_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, shards: int = 16, stratum: str = "source", seed: int = 0
) -> None:
    """Write ``docs`` to a new Parquet table partitioned by ``shard``, with files and rows ordered by ``slot``.

    Only ids and strata are ranked. Rows with the same id and stratum (including nulls) are treated as one document and
    share a slot.
    """
    join_key = struct(col("doc_id"), quoted_col(stratum).alias("stratum")).alias("key")
    assignments = assign_shards(
        docs.select(join_key).select("key.*").distinct(), shards, "stratum", seed
    )
    shard_lookup = assignments.select(
        struct("doc_id", "stratum").alias("key"), "shard", "slot"
    )
    rows = docs.select(join_key, struct("*").alias("row")).join(shard_lookup, "key")
    sharded = rows.select(
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("slot"))
        .alias("row")
    )
    ordered = (
        sharded.select("row.*")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
