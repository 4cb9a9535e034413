"""Tests for the referential integrity audit."""

from menagerie.datasets import (
    CREATURES,
    CREATURES_MOVES,
    CREATURES_SPECIES,
    GENERATIONS_SPECIES,
)
from menagerie.plans.audits.integrity import orphan_references
from tests.support import collect_rows


def test_counts_orphan_references_without_a_join(spark, data, monkeypatch, capsys):
    monkeypatch.setattr("menagerie.plans.audits.integrity.materialize", lambda df: df)
    data.stage(CREATURES, [("a", "u"), ("a", "u"), ("hex", "u"), (None, "u")])
    data.stage(CREATURES_MOVES, [("a", "hex")] * 1_000 + [("b", None)])
    data.stage(CREATURES_SPECIES, [("a", 1), ("b", -2), ("b", None)])
    data.stage(GENERATIONS_SPECIES, [("s", "u", None, 1)])
    orphans_df = orphan_references(spark, data.path)
    assert sorted(collect_rows(orphans_df)) == [
        ("creatures_moves", "creature_name", "b", 1),
        ("creatures_moves", "move_name", "hex", 1_000),
        ("creatures_species", "creature_name", "b", 2),
        ("creatures_species", "specie_id", "-2", 1),
    ]
    orphans_df.explain()
    assert "Join" not in capsys.readouterr().out
