"""Documents in ascending id order over many tasks, without a global sort in one of them.

Ids are cut into ranges at their approximate quantiles. Each range is one
partition, sorted inside, so the order of the table is the order of its ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_ID = -(1 << 63)  # stands for a null id where keys must not be null; sorts first as nulls do


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text (null becomes empty) and tie, which orders different texts that share an id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.hash(text).alias("tie"))


def keyed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole rows as one column `row`, with id (never null) and tie as in `texts_of`; no names can clash."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"),
                       F.hash(F.coalesce(docs[text_col], F.lit(""))).alias("tie"))


def range_bounds(ids: DataFrame, column: str = "doc_id") -> list[int]:
    """Ascending ids at which a new range starts; as many ranges as the session's shuffle partitions."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if parts < 2:
        return []
    shares = [k / parts for k in range(1, parts)]
    found = ids.agg(F.percentile_approx(column, shares, 10_000)).first()[0]
    return sorted(set(found or []))


def range_of(bounds: list[int], column: str = "doc_id") -> Column:
    """The number of an id's range, from 0; null ids come first."""
    if not bounds:
        return F.lit(0)
    low = F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= F.col(column))
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.size(low))


def followed(texts: DataFrame) -> DataFrame:
    """Rows sorted by (doc_id, tie), each range followed by the first row of the next one.

    Adds `follower`, true for those extra rows. After the last range comes the
    first row of the table, so every row that is no follower has a next row in
    its own partition.
    """
    spark = texts.sparkSession
    bounds = range_bounds(texts)
    ranged = texts.withColumn("range", range_of(bounds))
    firsts = sorted(
        (r["range"], r["doc_id"]) for r in ranged.groupBy("range").agg(
            F.when(F.count("doc_id") == F.count(F.lit(1)), F.min("doc_id")).alias("doc_id")).collect())
    after = [(here[0], there[1]) for here, there in zip(firsts, firsts[1:] + firsts[:1])]
    links = F.broadcast(spark.createDataFrame(after, "range int, first long"))
    extra = texts.join(links, texts["doc_id"].eqNullSafe(links["first"])).drop("first").withColumn("follower", F.lit(True))
    both = ranged.withColumn("follower", F.lit(False)).unionByName(extra)
    return both.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("range", "follower", "doc_id", "tie")
