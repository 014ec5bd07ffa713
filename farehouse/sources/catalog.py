"""Makes the lakehouse's tables available to SQL by name."""

from collections.abc import Iterable

from farehouse.sources.lakehouse import Lakehouse, TableSpec


def publish_views(
    lake: Lakehouse, specs: Iterable[TableSpec], prefix: str = ""
) -> list[str]:
    """Create a view per written table, such as ``silver.trips``; returns their names.

    A view shows its table as it is now. A lakehouse with a ``catalog_prefix`` keeps it so with
    every write. ``prefix`` goes before the database names, to keep lakehouses apart in one catalog.
    """
    return [name for spec in specs if (name := lake[spec].publish(prefix))]
