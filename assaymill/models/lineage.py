"""Lineage of the published warehouse tables: their layers and dependencies."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Model:
    """A published table.

    Attributes:
        needs: Upstream tables that must pass their checks before this one is built.
        after: Upstream tables that are read even if their checks failed.
        view_of: For a silver view, the table of labelled rows that it filters.
    """

    layer: str
    needs: tuple[str, ...] = ()
    after: tuple[str, ...] = ()
    view_of: str | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """All direct upstream dependencies of this table."""
        return (*self.needs, *self.after)


# Listed in topological order: every table comes after its inputs.
MODELS = {
    "bronze_customers": Model("bronze"),
    "bronze_products": Model("bronze"),
    "bronze_orders": Model("bronze"),
    "silver_customers": Model(
        "silver", ("bronze_customers",), view_of="labelled_customers"
    ),
    "silver_products": Model(
        "silver", ("bronze_products",), view_of="labelled_catalog"
    ),
    "silver_orders": Model(
        "silver", ("bronze_orders", "silver_customers"), view_of="labelled_orders"
    ),
    "silver_order_items": Model(
        "silver", ("silver_orders", "silver_products"), view_of="labelled_lines"
    ),
    "silver_quarantine": Model(
        "silver", ("silver_orders", "silver_products"), after=("silver_order_items",)
    ),
    "products_snapshot": Model("snapshots", ("silver_products",)),
    "dim_customers": Model("gold", ("silver_customers",)),
    "dim_products": Model("gold", ("products_snapshot",)),
    "dim_dates": Model("gold"),
    "fct_order_items": Model(
        "gold", ("silver_order_items", "dim_customers", "dim_products", "dim_dates")
    ),
    "fct_daily_sales": Model("gold", ("fct_order_items",)),
    "dq_layer_reconciliation": Model("gold", ("fct_daily_sales", "silver_quarantine")),
}


def stored_name(model: str) -> str:
    """Return the name of the stored table that holds a model's rows."""
    return MODELS[model].view_of or model


def select(selectors: Iterable[str]) -> set[str]:
    """Resolve a mix of model and layer names to a set of model names."""
    selected = set()
    for selector in selectors:
        matches = {
            name for name, model in MODELS.items() if selector in (name, model.layer)
        }
        if not matches:
            raise ValueError(
                f"{selector} is neither a table nor a layer of the warehouse"
            )
        selected |= matches
    return selected


def select_with_downstream(*selectors: str) -> list[str]:
    """Return the selected models or layers and all downstream models, in build order."""
    selected = select(selectors)
    for name, model in MODELS.items():
        if selected.intersection(model.inputs):
            selected.add(name)
    return [name for name in MODELS if name in selected]


def select_with_upstream(*selectors: str) -> list[str]:
    """Return the selected models or layers and all upstream models, in build order."""
    selected = select(selectors)
    for name, model in reversed(MODELS.items()):
        if name in selected:
            selected.update(model.inputs)
    return [name for name in MODELS if name in selected]
