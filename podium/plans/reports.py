"""Medal reports: leaderboards, gender tallies, totals and disciplines.

A report is one long table ``(section, pos, label, category, count)`` so all
sections travel together and render in any tool:

* ``top_athletes`` / ``bottom_athletes``: the first and last k athletes of
  the most-medals list (count descending, then name), ``pos`` 1..k;
* ``tally``: rows per gender (Female, Male) and medal class (Gold, Silver,
  Bronze), zero when absent;
* ``total``: the three classes summed per gender;
* ``disciplines``: rows per distinct discipline.

Every section is an aggregation over the medalist rows; the leaderboards
use the per-group top-k, so the report never sorts all athletes in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.aggregates import bottom_k_per_group, top_k_per_group
from podium.plans.olympic import OLYMPIC_MEDALISTS_SQL, run_olympic_medalists
from podium.plans.paralympic import PARALYMPIC_MEDALISTS_SQL, run_paralympic_medalists

GENDERS = ("Female", "Male")
MEDAL_CLASSES = ("Gold", "Silver", "Bronze")


def medal_report(
    medalists: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = 10,
    totals: bool = True,
    disciplines: bool = True,
    genders: Sequence[str] = GENDERS,
    classes: Sequence[str] = MEDAL_CLASSES,
) -> DataFrame:
    """Report sections over rows with ``athlete``, ``gender``, ``medal``, ``discipline``.

    With ``group_cols`` the report is computed per group (for instance per
    collection) and the group columns lead the output.
    """
    groups = list(group_cols)
    order = [F.desc("count"), F.asc("label")]
    reverse = [F.asc("count"), F.desc("label")]
    per_athlete = (
        medalists.where(F.col("athlete").isNotNull())
        .groupBy(*groups, F.col("athlete").alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def section(df: DataFrame, name: str, with_pos: bool) -> DataFrame:
        pos = F.col("pos") if with_pos else F.lit(None).cast("int")
        return df.select(
            *groups,
            F.lit(name).alias("section"),
            pos.cast("int").alias("pos"),
            F.col("label"),
            F.col("category") if "category" in df.columns else F.lit("all").alias("category"),
            F.col("count").cast("bigint").alias("count"),
        )

    parts = [
        section(top_k_per_group(per_athlete, groups, k, order, "label"), "top_athletes", True),
        section(bottom_k_per_group(per_athlete, groups, k, order, reverse, "label"), "bottom_athletes", True),
    ]

    combos = [(g, c) for g in genders for c in classes]
    counters = medalists.groupBy(*groups).agg(
        *[
            F.count_if((F.col("gender") == F.lit(g)) & (F.col("medal") == F.lit(c))).alias(f"_c{i}")
            for i, (g, c) in enumerate(combos)
        ]
    )
    tally = counters.select(
        *groups,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(g).alias("label"), F.lit(c).alias("category"), F.col(f"_c{i}").alias("count"))
                    for i, (g, c) in enumerate(combos)
                ]
            )
        ).alias("_t"),
    ).select(*groups, "_t.label", "_t.category", "_t.count")
    parts.append(section(tally, "tally", False))

    if totals:
        per_gender = [
            F.struct(
                F.lit(g).alias("label"),
                F.lit("all").alias("category"),
                sum((F.col(f"_c{i}") for i, (gg, _) in enumerate(combos) if gg == g), F.lit(0)).alias("count"),
            )
            for g in genders
        ]
        total = counters.select(*groups, F.explode(F.array(*per_gender)).alias("_t")).select(
            *groups, "_t.label", "_t.category", "_t.count"
        )
        parts.append(section(total, "total", False))

    if disciplines:
        per_discipline = (
            medalists.where(F.col("discipline").isNotNull())
            .groupBy(*groups, F.col("discipline").alias("label"))
            .agg(F.count(F.lit(1)).alias("count"))
        )
        parts.append(section(per_discipline, "disciplines", False))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def olympic_medal_report(medalists: DataFrame, k: int = 10) -> DataFrame:
    """Olympic report: leaderboards and the gender tally."""
    return medal_report(medalists, k=k, totals=False, disciplines=False)


def paralympic_medal_report(medalists: DataFrame, k: int = 10) -> DataFrame:
    """Paralympic report: leaderboards, gender tally and totals, disciplines."""
    return medal_report(medalists, k=k, totals=True, disciplines=True)


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def run_olympic_medal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Olympic medalist table, then report from the written table.

    The report reads its input once per section; reading a written table
    keeps the roster and population joins to one run.
    """
    return olympic_medal_report(run_olympic_medalists(spark, folder))


def run_paralympic_medal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Paralympic medalist table, then report from the written table."""
    return paralympic_medal_report(run_paralympic_medalists(spark, folder))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.


def medal_report_sql(source_sql: str, totals: bool, disciplines: bool, group: str | None = None) -> str:
    """SQL of the report sections over the rows of ``source_sql``."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    gsel = f"{group}, " if group else ""
    groups_sql = f"SELECT DISTINCT {group} FROM src" if group else "SELECT 1 AS _one"
    match = f"AND s.{group} = gr.{group}" if group else ""
    sql = f"""
WITH src AS ({source_sql}),
c AS (SELECT {g}athlete AS label, count(*) AS count FROM src WHERE athlete IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER ({part}ORDER BY count DESC, label ASC) AS i,
             count(*) OVER ({part}) AS n FROM c),
gr AS ({groups_sql}),
combos AS (SELECT * FROM (VALUES ('Female', 'Gold'), ('Female', 'Silver'), ('Female', 'Bronze'),
                                 ('Male', 'Gold'), ('Male', 'Silver'), ('Male', 'Bronze')) v(label, category)),
tally AS (
  SELECT {"gr." + group + ", " if group else ""}combos.label, combos.category,
         (SELECT count(*) FROM src s WHERE s.gender = combos.label AND s.medal = combos.category {match}) AS count
  FROM gr CROSS JOIN combos)
SELECT {gsel}'top_athletes' AS section, i::INTEGER AS pos, label, 'all' AS category, count FROM r WHERE i <= 10
UNION ALL
SELECT {gsel}'bottom_athletes', (i - greatest(n - 10, 0))::INTEGER, label, 'all', count FROM r WHERE i > n - 10
UNION ALL
SELECT {gsel}'tally', NULL::INTEGER, label, category, count FROM tally
"""
    if totals:
        sql += f"""UNION ALL
SELECT {gsel}'total', NULL::INTEGER, label, 'all', sum(count)::BIGINT FROM tally GROUP BY ALL
"""
    if disciplines:
        sql += f"""UNION ALL
SELECT {gsel}'disciplines', NULL::INTEGER, discipline, 'all', count(*) FROM src
WHERE discipline IS NOT NULL GROUP BY ALL
"""
    return sql


OLYMPIC_MEDAL_REPORT_SQL = medal_report_sql(OLYMPIC_MEDALISTS_SQL, totals=False, disciplines=False)

PARALYMPIC_MEDAL_REPORT_SQL = medal_report_sql(PARALYMPIC_MEDALISTS_SQL, totals=True, disciplines=True)
