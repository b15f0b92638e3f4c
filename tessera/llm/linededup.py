"""Lines that many documents share, found with sorted runs of line hashes.

`LineRuns` holds how many documents each line occurs in as sorted runs on shared
storage, in levels. A batch of documents is merge-anti-joined with the runs, so
that lines known to be common are not counted again, and what is left becomes a
run of its own. Once a level has `fanout` runs they are merged into one of the
next level, so a line is rewritten only as often as there are levels. Runs are
bucketed by hash: only the new batch is shuffled, however much the runs hold.

A line's key is its text without blanks at both ends and with A-Z lower-cased.
Keys are compared by 96 bits of hashes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.workdir import fresh_dir, stored

BLANKS = "\x20\t\n\x0b\x0c\r"
KEY = ["key", "check"]


def _line_keys(text: Column) -> Column:
    """Array of the keys of a text's lines, as strings that are equal where the keys are.

    Taking UTF-8 bytes for Latin-1 letters before lower-casing changes no two different
    texts to the same one but for A-Z, and is several times faster than translate().
    """
    lowered = F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hashed(line: str) -> list[Column]:
    return [F.xxhash64(line).alias("key"), F.hash(line).alias("check")]


def _texts(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(docs[text_col], F.lit(""))


@dataclass
class LineRuns:
    """Documents per line key over all batches added so far; `levels` lists the tables of the runs."""

    spark: SparkSession
    min_docs: int
    fanout: int = 2
    levels: list[list[str]] = field(default_factory=list)

    def _write(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (counts.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY)
         .option("path", fresh_dir(self.spark, "line-runs")).saveAsTable(name))
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.spark.table, runs)).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))

    def add(self, counts: DataFrame) -> None:
        """Add a batch: `key`, `check` and `n_docs` of its lines, as `document_counts` gives them."""
        for run in [name for level in self.levels for name in level]:
            counts = counts.join(self.spark.table(run).where(F.col("n_docs") >= self.min_docs), KEY, "left_anti")
        new, level = self._write(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(new)
            if len(self.levels[level]) < self.fanout:
                return
            new = self._write(self._merged(self.levels[level]))
            self._forget(level)
            level += 1

    def _forget(self, level: int) -> None:
        """Take a level's runs out of the catalog; their files stay, as tasks may still read them."""
        for name in self.levels[level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels[level] = []

    def close(self) -> None:
        for level in range(len(self.levels)):
            self._forget(level)

    def common(self) -> DataFrame:
        """key and check of the lines found in at least `min_docs` documents."""
        runs = [name for level in self.levels for name in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select(*KEY)


def document_counts(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """key, check and n_docs of all lines but blank ones, within each value of the `keep` columns."""
    lines = docs.select(*keep, F.explode(F.array_distinct(_line_keys(_texts(docs, text_col)))).alias("line"))
    return lines.where("line <> ''").groupBy(*keep, *_hashed("line")).agg(F.count(F.lit(1)).alias("n_docs"))


def _without(text: Column, dropped: Column) -> Column:
    """`text` without the lines at the ascending positions `dropped`: the stretches between them, joined."""
    lines = F.split(text, "\n")
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    # the array of one struct keeps both from being worked out again for every stretch
    kept = F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), lambda s: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(s["ends"]) - 1),
        lambda k: F.slice(s["lines"], F.get(s["ends"], k - 1) + 2, F.get(s["ends"], k) - F.get(s["ends"], k - 1) - 1))))
    return F.array_join(kept[0], "\n")


def without_common_lines(docs: DataFrame, min_docs: int, batches: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """doc_id, n_lines, n_dropped and kept, the text without the lines whose key occurs in `min_docs` documents or more.

    Every row is a document of its own, also where rows or ids repeat; null ids
    stay. Null and empty texts have one empty line. Blank lines are never dropped.
    The corpus goes into the runs in `batches` parts. Other columns are ignored.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), _texts(docs, text_col).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    part = F.pmod(F.col("text_hash"), F.lit(batches)).alias("part")
    counts = stored(document_counts(texts.select(part, "text"), keep=("part",)), "line-counts")
    runs = LineRuns(docs.sparkSession, min_docs)
    for k in range(batches):
        runs.add(counts.where(F.col("part") == k).drop("part"))
    common = stored(runs.common(), "common-lines")
    runs.close()

    lines = texts.select("doc_id", "text_hash", F.posexplode(_line_keys(F.col("text"))).alias("pos", "line"))
    found = lines.where("line <> ''").select("doc_id", "text_hash", "pos", *_hashed("line")).join(common, KEY, "left_semi")
    dropped = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.array_sort(F.collect_set("pos")).alias("dropped"))
    same = texts["doc_id"].eqNullSafe(dropped["id"]) & (texts["text_hash"] == dropped["hash"])
    return texts.join(dropped, same, "left").select(
        "doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("kept"))
