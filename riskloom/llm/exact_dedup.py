"""Skew-resistant exact deduplication in three stages, so that no single task processes an entire large group.

1. Duplicates are pre-aggregated within each Arrow batch, before any shuffle.
2. The local groups are merged by digest and salt.
3. The salted winners of each digest, at most one per salt and text, are merged globally.

Every stage compares full texts; digests are only used for partitioning. A text is shuffled a second time only if its
digest occurs under multiple salts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.shuffles import step

# Nearby ids, which are stored together, share a salt so that their duplicates can be pre-aggregated locally.
_IDS_PER_SALT_BLOCK = 4096


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    salts: int = 1024,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept, digest`` for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest id in each group is kept. Repeated rows
    are each counted and returned. Null ids rank lowest, so ``keep_id`` is null only if every id in the group is null.
    Empty input returns no rows, and other columns are ignored. A hot key is spread over up to ``salts`` tasks.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        _text_as_binary(text_col).alias("content"),
    )
    salt = F.pmod(
        F.xxhash64(F.floor(F.col("doc_id") / _IDS_PER_SALT_BLOCK)), F.lit(salts)
    )
    rows = rows.withColumns({"digest": digest(F.col("content")), "salt": salt})

    local_groups = rows.mapInArrow(
        _preaggregate_batches,
        "digest string, salt long, content binary, ids array<long>",
    )
    salted_groups = step(
        _merge_salted_groups(local_groups, _find_multi_salt_digests(rows))
    )

    text_window = Window.partitionBy("group.digest", "content")
    winners = salted_groups.filter(F.col("content").isNotNull()).select(
        "group",
        F.max("group.winner").over(text_window).alias("global_winner"),
        F.sum("size").over(text_window).alias("global_size"),
    )
    members = salted_groups.drop("content").join(winners, "group", "left")
    members = members.select(
        F.explode("ids").alias("doc_id"),
        F.coalesce("global_winner", "group.winner").alias("keep_id"),
        F.coalesce("global_size", "size").alias("group_size"),
        "group.digest",
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id and preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    winners = find_exact_duplicates(docs, id_col, text_col).filter("kept")
    join_key = F.struct(
        F.col(id_col).cast("long").alias("doc_id"),
        sha256(_text_as_binary(text_col)).alias("digest"),
    )
    rows = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    rows = rows.join(
        winners.select(F.struct("doc_id", "digest").alias("key")), "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def _text_as_binary(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = ["digest", "salt", "content"]
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([("doc_id", "list")])
        )
        yield from groups.select([*keys, "doc_id_list"]).rename_columns(
            [*keys, "ids"]
        ).to_batches(1024)


def _find_multi_salt_digests(rows: DataFrame) -> DataFrame:
    """Return the (digest, salt) pairs whose digest occurs under more than one salt."""
    digest_salts = rows.select("digest", "salt").distinct()
    return digest_salts.withColumn(
        "spread", F.count("*").over(Window.partitionBy("digest")) > 1
    ).filter("spread")


def _merge_salted_groups(
    local_groups: DataFrame, multi_salt_digests: DataFrame
) -> DataFrame:
    """Annotate each local group with the winner and size of its salted group.

    The text is retained on one row per salted group, and only if its digest also occurs under another salt.
    """
    text_window = Window.partitionBy("digest", "salt", "content")
    winner = F.max(F.array_max("ids")).over(text_window).alias("winner")
    is_representative = F.col("spread") & (
        F.row_number().over(text_window.orderBy("salt")) == 1
    )
    return local_groups.join(multi_salt_digests, ["digest", "salt"], "left").select(
        F.struct("digest", "salt", winner).alias("group"),
        F.sum(F.size("ids")).over(text_window).alias("size"),
        "ids",
        F.when(is_representative, F.col("content")).alias("content"),
    )
