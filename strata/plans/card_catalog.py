"""The card catalog described as data: source tables, Silver rules, Gold outputs.

The operators are schema-agnostic; everything specific to the catalog lives
here, so a new source column or table is a change to these specs only.
"""

from __future__ import annotations

from dataclasses import dataclass

# The six source tables, in extract order, by their lower-case names.
SOURCE_TABLES = (
    "cards",
    "spawnables",
    "forecast",
    "exile",
    "synergy_tag_rules",
    "synergy_combo_rules",
)

# Card key shared by cards, spawnables (parent card) and exile.
CARD_KEY = "CardId"

# Card flags.
SPAWNABLE = "IsSpawnable"
VETERAN = "IsVeteran"
FORECASTABLE = "IsForecastable"
PERMANENT_POOL = "IsPermanentPool"

# The 23 analysis columns Silver keeps from cards, in order.
CARD_COLUMNS = (
    "CardId",
    "CardName",
    "CardType",
    "CardNation",
    "CardRarity",
    "CardSubType",
    "CostToPlay",
    "CostToOperate",
    "Attack",
    "HitPoint",
    "Keywords",
    "CardEffect",
    "IsVeteran",
    "VeteranCostToOperate",
    "VeteranAttack",
    "VeteranHitPoint",
    "VeteranKeywords",
    "VeteranEffect",
    "Status",
    "Expansion",
    "IsPermanentPool",
    "IsSpawnable",
    "IsForecastable",
)

# Audit columns every Silver drop-list removes (stored as CreatedDate, ModifiedDate).
AUDIT_COLUMNS = ("createddate", "modifieddate")

# Columns each Silver drop-list removes, audit columns included.
SPAWNABLES_DROPPED = (
    "SpawnImagePaths",
    "Spawn6KImagePaths",
    "Spawn9KImagePaths",
    "Spawn12KImagePaths",
) + AUDIT_COLUMNS
FORECAST_DROPPED = ("ForecastCardImagePath", "ParentCardImagePath") + AUDIT_COLUMNS

# The child columns of the warehouse spawn_chain, in order; childcardid follows them.
DATED_SPAWN_COLUMNS = (
    "SpawnCardName",
    "SpawnCardType",
    "SpawnKeywords",
    "SpawnCardCost",
    "SpawnCostToOperate",
    "SpawnAttack",
    "SpawnHitPoint",
    "SpawnCardEffect",
    "Spawn6KCardName",
    "Spawn6KCardEffect",
    "Spawn9KCardName",
    "Spawn9KCardEffect",
    "Spawn12KCardName",
    "Spawn12KCardEffect",
)
CHILD_CARD_ID = "ChildCardId"
DATED_CHILD_CARD_ID = "childcardid"
BUILD_DATE_COLUMN = "createddate"

# Veteran statistics: NULL for cards that are not veterans.
VETERAN_COLUMNS = (
    "VeteranCostToOperate",
    "VeteranAttack",
    "VeteranHitPoint",
    "VeteranKeywords",
    "VeteranEffect",
)

# Columns of the report's parent-to-child table visual.
SPAWN_REPORT_COLUMNS = (
    "CardName",
    "CardNation",
    "SpawnCardName",
    "SpawnCardType",
    "SpawnAttack",
    "SpawnHitPoint",
)

# Silver tables stored by the key that both Gold and the warehouse join them on.
SILVER_BUCKETED_BY = {"spawnables": CARD_KEY}

# Gold outputs: five derived tables, then a copy of each Silver table.
GOLD_DERIVED = (
    "spawn_chain",
    "eligible_for_forecast",
    "veteran_cards",
    "permanent_pool_cards",
    "exile_data",
)
GOLD_TABLES = GOLD_DERIVED + SOURCE_TABLES


@dataclass(frozen=True)
class SilverRule:
    """How Silver shapes one table: a keep-list (ordered, all required) or a drop-list."""

    mode: str
    columns: tuple[str, ...]

    def required(self) -> tuple[str, ...]:
        """Columns that must be present before Silver can be built."""
        return self.columns if self.mode == "keep" else ()


SILVER_RULES = {
    "cards": SilverRule("keep", CARD_COLUMNS),
    "spawnables": SilverRule("drop", SPAWNABLES_DROPPED),
    "forecast": SilverRule("drop", FORECAST_DROPPED),
    "exile": SilverRule("drop", AUDIT_COLUMNS),
    "synergy_tag_rules": SilverRule("drop", AUDIT_COLUMNS),
    "synergy_combo_rules": SilverRule("drop", AUDIT_COLUMNS),
}
