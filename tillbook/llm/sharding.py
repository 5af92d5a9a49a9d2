"""Shuffled shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.runtime import stored, unique_column_name
from tillbook.operators.frames import summarize
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import numbered


def assign_shards(
    rows: DataFrame,
    shard_count: int,
    *,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
) -> DataFrame:
    """Add or replace each row's ``shard`` and its ``slot`` there, both counting from 0 without gaps.

    The rows of each source are shuffled by a seeded hash of ``key``, and row ``r`` of ``n`` gets the fractional
    rank ``(r - 1/2) / n``. Sorting by that spaces every source evenly, so any stretch of the order matches the
    mixture. The order is cut into shards whose row counts are at most one apart. Both rankings run in ranges,
    so no task holds a whole source or shard, and the result does not depend on how the input is partitioned.

    Rows without a source are a source of their own. Rows that share source and key, null or not, take
    consecutive ranks in any order. With fewer rows than shards, some shards are empty. Every column travels
    through both sorts, so pass only those that are needed.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.struct(F.col(source).alias("name")).alias("stratum"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.col(key).alias("identity"),
    )
    keyed = stored(keyed, "drawn-rows")
    sizes = stored(summarize(keyed, ["stratum"], members="count(*)"), "source-sizes")
    total = max(keyed.count(), 1)

    ranked = numbered(keyed, "rank", within=["stratum"], order_by=["draw", "identity"])
    sized = lookup(
        ranked, sizes, on=["stratum"], spread_by=["rank"], how="inner", keys_from=keyed
    )
    spaced = stored(
        sized.selectExpr("row", "stratum", "(rank - 0.5D) / members AS fraction"),
        "fractional-ranks",
    )
    interleaved = numbered(spaced, "place", order_by=["fraction", "stratum"])

    shard = f"(place - 1) * {shard_count} div {total}"
    first_of_shard = f"(({shard}) * {total} + {shard_count - 1}) div {shard_count}"
    kept = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return interleaved.select(
        *kept,
        F.expr(f"int({shard}) AS shard"),
        F.expr(f"place - 1 - {first_of_shard} AS slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shard_count: int,
    *,
    seed: int = 0,
    rows_per_file: int = 100_000,
) -> None:
    """Write ``docs`` to a new folder with a subfolder per shard, whose files in the order of names ascend by slot.

    The places come from ``assign_shards`` over ``source`` and ``doc_id`` alone. The texts move twice: to their
    place, and to its file.
    """
    identity, copy, place = (
        unique_column_name(docs, name) for name in ("identity", "copy", "place")
    )

    def identified(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn(identity, F.struct("source", "doc_id"))
        return rows.withColumn(
            copy,
            F.expr(f"row_number() OVER (PARTITION BY {identity} ORDER BY {identity})"),
        )

    places = identified(
        assign_shards(docs.select("source", "doc_id"), shard_count, seed=seed)
    )
    places = places.select(F.struct(identity, copy, "shard", "slot").alias(place))
    # As a difference, the copy's number is no key of the join, which so needs no shuffle of its own.
    is_own = F.expr(f"{identity} = {place}.{identity} AND {copy} - {place}.{copy} = 0")
    placed = identified(docs.drop("shard", "slot")).join(places, is_own)
    placed = placed.select("*", f"{place}.shard", f"{place}.slot").drop(
        identity, copy, place
    )

    files = docs.count() // shard_count // rows_per_file + 1
    in_files = placed.repartitionById(
        shard_count * files, F.expr(f"int(shard * {files} + slot div {rows_per_file})")
    )
    in_files.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
