"""Definitions of the nine datasets and their landing file, staging and core schemas."""

from __future__ import annotations

from dataclasses import dataclass

LINEAGE_SCHEMA = "filename string, editor string, modify_date timestamp"

# The bigint columns in each layer. All other data columns are strings.
_STAGING_NUMERIC_COLUMNS = frozenset({"specie_id"})
_CORE_NUMERIC_COLUMNS = frozenset({"specie_id", "power"})

# Generations used as pivot columns in the crosstab, oldest first.
REPORTED_GENERATIONS = (
    "generation-i",
    "generation-ii",
    "generation-iii",
    "generation-iv",
    "generation-v",
    "generation-vi",
    "generation-vii",
    "generation-viii",
)

# The stats that nearly every creature has.
MAIN_STATS = ("vigor", "might", "guard", "focus", "resolve", "haste")


@dataclass(frozen=True)
class Dataset:
    """A flat dataset definition. Columns are loaded by position, so ``staging_columns`` must match the file order."""

    name: str
    feed: str
    usual_header: str
    staging_columns: tuple[str, ...]
    core_columns: tuple[str, ...]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def file_schema(self) -> str:
        return _build_schema_ddl(self.staging_columns, frozenset())

    @property
    def staging_schema(self) -> str:
        return f"{_build_schema_ddl(self.staging_columns, _STAGING_NUMERIC_COLUMNS)}, {LINEAGE_SCHEMA}"

    @property
    def core_schema(self) -> str:
        return _build_schema_ddl(self.core_columns, _CORE_NUMERIC_COLUMNS)

    @property
    def cast_on_load(self) -> tuple[str, ...]:
        """Columns cast from string to bigint when a file is loaded into staging."""
        return tuple(
            name for name in self.staging_columns if name in _STAGING_NUMERIC_COLUMNS
        )

    @property
    def cast_on_promotion(self) -> tuple[str, ...]:
        """Columns cast from string to bigint on promotion from staging to core."""
        return tuple(
            name
            for name in self.core_columns
            if name in _CORE_NUMERIC_COLUMNS - _STAGING_NUMERIC_COLUMNS
        )


def _build_schema_ddl(columns: tuple[str, ...], numeric_columns: frozenset[str]) -> str:
    return ", ".join(
        f"{name} {'bigint' if name in numeric_columns else 'string'}"
        for name in columns
    )


def _make_entity_dataset(name: str) -> Dataset:
    return Dataset(
        name=name,
        feed="stg_resources",
        usual_header="name,url",
        staging_columns=("name", "url"),
        core_columns=("name",),
    )


CREATURES = _make_entity_dataset("creatures")
TYPES = _make_entity_dataset("types")
MOVES = _make_entity_dataset("moves")
GENERATIONS = _make_entity_dataset("generations")

CREATURES_STATS = Dataset(
    name="creatures_stats",
    feed="stg_creatures_stats",
    usual_header="base_stat,stat.name,creature",
    staging_columns=("power", "characteristic", "creature_name"),
    core_columns=("power", "characteristic", "creature_name"),
)
CREATURES_TYPES = Dataset(
    name="creatures_types",
    feed="stg_creatures_types",
    usual_header="creature,type",
    staging_columns=("creature_name", "creature_type"),
    core_columns=("creature_name", "creature_type"),
)
CREATURES_MOVES = Dataset(
    name="creatures_moves",
    feed="stg_creatures_moves",
    usual_header="creature,move",
    staging_columns=("creature_name", "move_name"),
    core_columns=("creature_name", "move_name"),
)
GENERATIONS_SPECIES = Dataset(
    name="generations_species",
    feed="stg_generations_species",
    usual_header="specie_name,specie_url,generation,specie_id",
    staging_columns=("specie_name", "specie_url", "generation_name", "specie_id"),
    core_columns=("generation_name", "specie_id"),
)
CREATURES_SPECIES = Dataset(
    name="creatures_species",
    feed="stg_creatures_species",
    usual_header="creature,specie_id",
    staging_columns=("creature_name", "specie_id"),
    core_columns=("creature_name", "specie_id"),
)

ENTITY_DATASETS = (CREATURES, TYPES, MOVES, GENERATIONS)
LINK_DATASETS = (
    CREATURES_STATS,
    CREATURES_TYPES,
    CREATURES_MOVES,
    GENERATIONS_SPECIES,
    CREATURES_SPECIES,
)
ALL_DATASETS = ENTITY_DATASETS + LINK_DATASETS
