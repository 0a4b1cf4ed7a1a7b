"""A fitted linear model that is stored as a lake table and applied as a column expression."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorlake.sources.lake import Lake
from tenorlake.tables import TableSpec

_INTERCEPT_TERM = "(intercept)"
_TRAINED_TERM = "(trained)"


def model_table_spec(name: str) -> TableSpec:
    return TableSpec(
        name, "models", "term string, weight double", key=("term",), dated_by=None
    )


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. ``trained`` is false if set manually."""

    intercept: float
    weights: dict[str, float]
    trained: bool = True

    def predict(self) -> Column:
        terms = (
            F.col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return sum(terms, F.lit(self.intercept))

    def save(self, lake: Lake, name: str) -> None:
        terms = {
            _INTERCEPT_TERM: self.intercept,
            _TRAINED_TERM: float(self.trained),
            **self.weights,
        }
        term_map = F.create_map(
            *[F.lit(item) for term in terms.items() for item in term]
        )
        terms_df = lake.spark.range(1).select(
            F.explode(term_map).alias("term", "weight")
        )
        lake.table(model_table_spec(name)).overwrite(terms_df)

    @classmethod
    def load(cls, lake: Lake, name: str) -> "LinearModel":
        terms = dict(lake.read(model_table_spec(name)).collect())
        intercept = terms.pop(_INTERCEPT_TERM)
        trained = terms.pop(_TRAINED_TERM, True)
        return cls(intercept, terms, bool(trained))
