"""Automatic alias proposals on small made-up spellings."""

from __future__ import annotations

from podium.plans.population import alias_audit, country_name_reconciliation
from tests.rows import medal, pop, record, table


def test_proposals_by_code_and_by_name(spark):
    # Made-up countries: one matched by code only, one by normalised name only, one by both.
    population = table(spark, "population", [
        pop("Zanland, Rep.", 10, code="ZAN"), pop("Great Oria", 20, code="ORI"), pop("Kelora", 30, code="KEL"),
        pop("Matched", 40, code="MAT"), pop("Ulmar, The", 50, code="XXU"),
    ])
    medals = table(spark, "medals", [
        medal(1, "A", "Republic of Zanland", country_code="ZAN"),
        medal(2, "B", "United Oria", country_code="ORI"),
        medal(3, "C", "Matched", country_code="MAT"),
        medal(4, "D", "Ulmar", country_code="ULM"),
    ])
    records = table(spark, "para_athletes", [record(1, "P", "Kélora", ["e"], ["1"])])
    aliases = table(spark, "country_aliases", [])
    got = {(r.variant, r.canonical): r.evidence
           for r in country_name_reconciliation(population, medals, records, aliases).collect()}
    assert got == {
        ("Zanland, Rep.", "Republic of Zanland"): "code+name",
        ("Great Oria", "United Oria"): "code",
        ("Kelora", "Kélora"): "name",
        ("Ulmar, The", "Ulmar"): "name",
    }


def test_alias_audit_flags_reversed_pairs(spark):
    population = table(spark, "population", [pop("Great Oria", 1)])
    medals = table(spark, "medals", [medal(1, "A", "United Oria")])
    records = table(spark, "para_athletes", [])
    aliases = table(spark, "country_aliases", [dict(variant="United Oria", canonical="Great Oria")])
    r = alias_audit(aliases, population, medals, records).collect()[0]
    assert (r.variant_found, r.canonical_found, r.reversed) == (False, False, True)
