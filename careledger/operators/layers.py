"""The staging layer as one object, so marts can share its DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from careledger.operators import staging

# The twelve staging models, in build order.
MODEL_NAMES = (
    "customers",
    "providers",
    "patients",
    "programs",
    "enrollments",
    "consents",
    "timer_sessions",
    "device_orders",
    "coordinator_notes",
    "vob_files",
    "billing_exports",
    "customer_roster_uploads",
)


class Staging:
    """The twelve staging DataFrames of one warehouse build.

    Each model is given as a DataFrame or as a function returning one; a
    function runs the first time its model is used, so a job that needs only
    document models never builds the feed tables.
    """

    def __init__(self, **models: DataFrame | Callable[[], DataFrame]):
        missing = set(MODEL_NAMES) - set(models)
        if missing:
            raise TypeError(f"missing staging models: {sorted(missing)}")
        self._models = dict(models)

    def __getattr__(self, name: str) -> DataFrame:
        models = self.__dict__.get("_models")
        if models is None or name not in models:
            raise AttributeError(name)
        value = models[name]
        if callable(value) and not isinstance(value, DataFrame):
            value = value()
            models[name] = value
        return value

    @classmethod
    def from_raw(cls, documents: Callable[[str], DataFrame], feed: Callable[[str], DataFrame]) -> "Staging":
        """Stage raw tables, each asked for on first use.

        ``documents`` gives the raw documents of a collection, ``feed`` the raw
        table of a feed, both by name.
        """

        def document_model(name: str) -> Callable[[], DataFrame]:
            return lambda: staging.DOCUMENT_MODELS[f"stg_{name}"](documents(name))

        def feed_model(source: str, model: Callable[[DataFrame], DataFrame]) -> Callable[[], DataFrame]:
            return lambda: model(feed(source))

        models = {name: document_model(name) for name in MODEL_NAMES if f"stg_{name}" in staging.DOCUMENT_MODELS}
        feeds = {name.removeprefix("stg_"): feed_model(*model) for name, model in staging.FEED_MODELS.items()}
        return cls(**models, **feeds)

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Published name -> DataFrame, in build order; only the tables in ``names``, if given."""
        wanted = None if names is None else set(names)
        return {f"stg_{name}": getattr(self, name) for name in MODEL_NAMES if wanted is None or f"stg_{name}" in wanted}
