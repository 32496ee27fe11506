"""Keeps the written Olympic medalist table right as awards and roster entries change.

Changes come in numbered runs: rows that were added and rows that were withdrawn; a correction is both. Only
the winners whose award or roster rows changed are worked out anew. What differs from their written rows is added to the table
with a sign, 1 for each new row and -1 for each that no longer holds, and the table is read as the sum.

Nothing written is changed or deleted. A run counts once its name is in the list of complete runs, so one that was
stopped is repeated from the start, and a complete one isn't applied again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.olympic import MEDALIST_COLUMNS, olympic_medalists

# What is remembered of awards and roster entries; those of one winner share the first two values.
AWARD = {"athlete_name": "string", "country": "string", "award_id": "bigint", "discipline": "string", "medal_type": "string"}
ENTRY = {"name": "string", "country": "string", "athlete_id": "bigint", "gender": "string", "birth_date": "string"}
MEDALIST = dict(zip(MEDALIST_COLUMNS, ("string", "int", "string", "string", "string", "string", "bigint"), strict=True))
SLOTS = 32
RUNS_PER_VERSION = 50


def changes(added: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Rows of one table that are new and rows that no longer hold, in one table of changes."""
    sides = [df.withColumn("present", F.lit(present)) for df, present in ((added, True), (withdrawn, False)) if df is not None]
    return reduce(DataFrame.unionByName, sides)


def _of(winners: DataFrame, rows: DataFrame, name: str, country: str) -> DataFrame:
    """The rows of some winners."""
    return rows.join(winners.toDF(name, country), [name, country], "left_semi")


class MedalistTable:
    """The medalist table in ``folder`` and the facts it was made from.

    Facts and rows are kept in slots by winner, so a run reads only the slots with changes. Now
    and then the current state is written together, and later runs start from there. One job may write at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, name: str, columns: dict[str, str], attempts: list[str], slots: list[int] | None = None) -> DataFrame:
        kinds = ", ".join(f"{c} {t}" for c, t in (columns | {"attempt": "string", "slot": "int"}).items())
        rows = self.spark.read.schema(kinds).parquet(f"{self.folder}/{name}").where(F.col("attempt").isin(attempts))
        return (rows if slots is None else rows.where(F.col("slot").isin(slots))).drop("attempt", "slot")

    def _write(self, df: DataFrame, name: str, attempt: str, winner: tuple[str, str]) -> None:
        slotted = df.withColumn("slot", F.pmod(F.xxhash64(*winner), F.lit(SLOTS)).cast("int"))
        slotted.repartition("slot").write.partitionBy("slot").parquet(f"{self.folder}/{name}/attempt={attempt}")

    def _complete(self) -> list[tuple[int, str, bool]]:
        """Number, name and kind of all complete runs, in order."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/complete")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return []
        return sorted(tuple(r) for r in self.spark.read.schema("run int, attempt string, whole boolean").parquet(f"{self.folder}/complete").collect())

    def _finish(self, run: int, attempt: str, whole: bool) -> None:
        self.spark.createDataFrame([(run, attempt, whole)], "run int, attempt string, whole boolean").coalesce(1).write.mode("append").parquet(f"{self.folder}/complete")

    def _current(self) -> list[str]:
        """The runs that make up the table: the last that has the whole state, and those after it."""
        done = self._complete()
        start = max((i for i, (_, _, whole) in enumerate(done) if whole), default=0)
        return [attempt for _, attempt, _ in done[start:]]

    def _slots(self, attempt: str) -> list[int]:
        """The slots in which a run changes awards or athletes, by the folders it has written."""
        found = set()
        for name in ("awards", "athletes"):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/attempt={attempt}")
            store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            found |= {x.getPath().getName() for x in store.listStatus(path)} if store.exists(path) else set()
        return sorted(int(x.removeprefix("slot=")) for x in found if x.startswith("slot="))

    def _changes(self, name: str, columns: dict[str, str], attempts: list[str], slots: list[int] | None = None) -> DataFrame:
        return self._read(name, columns | {"run": "int", "present": "boolean"}, attempts, slots)

    @staticmethod
    def _facts(changes: DataFrame, columns: dict[str, str]) -> DataFrame:
        """The rows whose latest change added them. Copies are one row."""
        latest = changes.groupBy(*columns).agg(F.max(F.struct("run", "present")).alias("last"))
        return latest.where("last.present").select(*columns)

    def apply(self, run: int, awards: DataFrame, athletes: DataFrame, dimension: DataFrame) -> None:
        """Apply the changes of ``run`` to the table; runs come in rising order, and one that is complete is passed over.

        ``awards`` and ``athletes`` are :func:`changes` of medal and roster rows. A withdrawn row must have
        the values it was added with; withdrawing what isn't there changes nothing. If one run both adds and withdraws a row, it stays.
        """
        if run in {n for n, _, _ in self._complete()}:
            return
        before, attempt = self._current(), f"{run:08d}-{uuid.uuid4().hex}"
        for name, df, columns in (("awards", awards, AWARD), ("athletes", athletes, ENTRY)):
            self._write(df.select(*columns, F.lit(run).alias("run"), "present").distinct(), name, attempt, tuple(columns)[:2])
        slots = self._slots(attempt) if before else None
        known = self._changes("awards", AWARD, [*before, attempt], slots)
        if before:  # else all winners are new
            changed = self._read("awards", AWARD, [attempt], slots).select(F.col("athlete_name").alias("athlete"), "country")
            changed = changed.union(self._read("athletes", ENTRY, [attempt], slots).select("name", "country")).distinct()
            known = _of(changed, known, "athlete_name", "country")
        else:
            known = known.repartition("athlete_name", "country")
        # Awards meet only athletes of their own winners, so these needn't be picked out. Sent by winner at once, both tables travel only once.
        roster = self._changes("athletes", ENTRY, [*before, attempt], slots).repartition("name", "country")
        facts = self._facts(known, AWARD), self._facts(roster, ENTRY)
        rows = olympic_medalists(*facts, dimension).select(*MEDALIST_COLUMNS, F.lit(1).cast("long").alias("n"))
        if before:
            old = _of(changed, self._read("medalists", MEDALIST | {"n": "bigint"}, before, slots), "athlete", "country")
            rows = rows.unionByName(old.withColumn("n", -F.col("n")))
        self._write(self._sums(rows), "medalists", attempt, ("athlete", "country"))
        self._finish(run, attempt, False)
        if len(before) >= RUNS_PER_VERSION:
            self.gather()

    def gather(self) -> None:
        """Write the current state together, so that reading and later runs start from it."""
        run, current = self._complete()[-1][0], self._current()
        attempt = f"{run:08d}-whole-{uuid.uuid4().hex}"
        for name, columns in (("awards", AWARD), ("athletes", ENTRY)):
            self._write(self._facts(self._changes(name, columns, current), columns).withColumns({"run": F.lit(run), "present": F.lit(True)}), name, attempt, tuple(columns)[:2])
        self._write(self._sums(self._read("medalists", MEDALIST | {"n": "bigint"}, current)), "medalists", attempt, ("athlete", "country"))
        self._finish(run, attempt, True)

    @staticmethod
    def _sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*MEDALIST_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")

    def read(self) -> DataFrame:
        """The medalist table, with a row for each award as :func:`podium.plans.olympic.olympic_medalists` has them."""
        rows = self._sums(self._read("medalists", MEDALIST | {"n": "bigint"}, self._current()))
        return rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("n")
