"""The model layers to fetch and the daily measures derived from each.

A catalogue is configuration that defines the rows and columns of a report. It is therefore held in driver memory,
with a size limit enforced when it is loaded from a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

MAX_LAYERS = 2_000

# Statistics produced by each daily aggregation rule, in report order.
RULE_STATS = {
    "min_max": ("min", "max"),
    "mean": ("mean",),
    "total": ("total",),
    "snow_depth": ("5%", "10%"),
    "wind_direction": ("mode",),
    "wind_class": ("mode",),
    "raw_mode": ("mode",),
    "snapshot": ("snapshot",),
}
NUMERIC_RULES = [rule for rule, stats in RULE_STATS.items() if "mode" not in stats]
_STATS_WITHOUT_SUFFIX = ("mode", "snapshot")


@dataclass(frozen=True)
class Layer:
    """One field of a weather model. A layer without a known rule is fetched but not reported."""

    name: str
    description: str
    rule: str | None


@dataclass(frozen=True)
class Measure:
    """A daily statistic of a layer, shown as one line of a report."""

    layer: Layer
    stat: str

    def label(self, style: str) -> str:
        """Return the display name, e.g. 'Air temperature Min' (``description``) or 'temp_min' (``layer``)."""
        omit_suffix = self.stat in _STATS_WITHOUT_SUFFIX
        if style == "description":
            return self.layer.description + (
                "" if omit_suffix else f" {self.stat.capitalize()}"
            )
        if style == "layer":
            return self.layer.name + ("" if omit_suffix else f"_{self.stat}")
        raise ValueError(f"label style must be 'description' or 'layer', not {style!r}")


@dataclass(frozen=True)
class Catalogue:
    """A collection of layers in report order."""

    layers: tuple[Layer, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> Catalogue:
        """Load a catalogue from a DataFrame with ``layer``, ``ordinal``, ``description`` and ``daily_rule`` columns."""
        rows = df.orderBy("ordinal", "layer").take(MAX_LAYERS + 1)
        if len(rows) > MAX_LAYERS:
            raise ValueError(
                f"a catalogue holds at most {MAX_LAYERS} layers; split it into several runs"
            )
        return cls(
            tuple(Layer(row.layer, row.description, row.daily_rule) for row in rows)
        )

    @property
    def names(self) -> list[str]:
        return [layer.name for layer in self.layers]

    @property
    def measures(self) -> list[Measure]:
        return [
            Measure(layer, stat)
            for layer in self.layers
            for stat in RULE_STATS.get(layer.rule, ())
        ]

    def only(self, names: Iterable[str]) -> Catalogue:
        """Return the catalogue filtered to the given layer names."""
        selected_names = set(names)
        return Catalogue(
            tuple(layer for layer in self.layers if layer.name in selected_names)
        )

    def having(self, *rules: str) -> Catalogue:
        """Return the catalogue filtered to layers with one of the given rules."""
        return Catalogue(tuple(layer for layer in self.layers if layer.rule in rules))

    def with_rules(self, rules: Mapping[str, str]) -> Catalogue:
        """Exactly the layers of ``rules``, each with its rule from there; unknown layers come last."""
        descriptions = {
            layer.name: layer.description for layer in self.only(rules).layers
        }
        descriptions.update({name: name for name in rules if name not in descriptions})
        return Catalogue(
            tuple(
                Layer(name, description, rules[name])
                for name, description in descriptions.items()
            )
        )

    def ruled_by(self, *rules: str) -> Column:
        """Return a predicate matching rows whose ``layer`` has one of the rules. Supports predicate pushdown."""
        return col("layer").isin(self.having(*rules).names)
