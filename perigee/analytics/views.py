"""The links and size range views, defined in SQL so they can be persisted in a catalog."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from perigee.functions.labels import range_label
from perigee.functions.links import build_link_sql
from perigee.operators.joins import build_many_to_many_sql
from perigee.sources.datasets import Tables

LINKS_VIEW = "space_objects_links"
SIZE_RANGE_VIEW = "estimated_size_range"
VIEW_NAMES = (LINKS_VIEW, SIZE_RANGE_VIEW)

# Label column -> (min diameter column, max diameter column, unit).
SIZE_LABELS = {
    "estimated_size_meters": (
        "estimated_diameter_meters_min",
        "estimated_diameter_meters_max",
        "m",
    ),
    "estimated_size_km": (
        "estimated_diameter_min_km",
        "estimated_diameter_max_km",
        "km",
    ),
    "estimated_size_miles": (
        "estimated_diameter_miles_min",
        "estimated_diameter_miles_max",
        "mi",
    ),
    "estimated_size_feet": (
        "estimated_diameter_feet_min",
        "estimated_diameter_feet_max",
        "ft",
    ),
}


@dataclass(frozen=True)
class LinkPatterns:
    """URL templates for an object's web page and API record. The defaults are placeholders."""

    page: str = "https://orbits.example.invalid/tools/lookup.html#/?obj={id}"
    api: str = "http://api.example.invalid/v1/rocks/{id}?api_key=DEMO_KEY"


def build_links_sql(space_objects: str, patterns: LinkPatterns = LinkPatterns()) -> str:
    """Build SQL that reconstructs each approach's URLs from its id, since they are not stored."""
    page = build_link_sql(patterns.page, "id")
    api = build_link_sql(patterns.api, "id")
    return f"SELECT id, name, {page} AS nasa_url, {api} AS self_api_link FROM {space_objects}"


def build_size_ranges_sql(space_objects: str, estimated_size: str) -> str:
    """Build SQL that joins each approach to every size range stored for its object."""
    labels = ", ".join(
        f"{range_label(*spec)} AS {name}" for name, spec in SIZE_LABELS.items()
    )
    objects_sql = f"(SELECT id, name, xxhash64(*) AS salt FROM {space_objects})"
    sizes_sql = f"(SELECT id, {labels}, xxhash64(*) AS salt FROM {estimated_size})"
    join_sql = build_many_to_many_sql("objects", "sizes", "id")
    return f"WITH objects AS {objects_sql}, sizes AS {sizes_sql} SELECT * FROM ({join_sql})"


def object_links(
    space_objects: DataFrame, patterns: LinkPatterns = LinkPatterns()
) -> DataFrame:
    """Run the `build_links_sql` query on a DataFrame."""
    query = build_links_sql("{objects}", patterns)
    return space_objects.sparkSession.sql(query, objects=space_objects)


def size_label(name: str) -> Column:
    """Return the expression over `estimated_size` for one of the `SIZE_LABELS`."""
    return expr(range_label(*SIZE_LABELS[name]))


def size_labels(estimated_size: DataFrame) -> DataFrame:
    """Return the id and four formatted size ranges for each row."""
    return estimated_size.select(
        "id", *[size_label(name).alias(name) for name in SIZE_LABELS]
    )


def size_ranges(space_objects: DataFrame, estimated_size: DataFrame) -> DataFrame:
    """Run the `build_size_ranges_sql` query on two DataFrames."""
    query = build_size_ranges_sql("{objects}", "{sizes}")
    return space_objects.sparkSession.sql(
        query, objects=space_objects, sizes=estimated_size
    )


def register_views(tables: Tables, patterns: LinkPatterns = LinkPatterns()) -> None:
    """Register both views as temporary views in the session."""
    objects = tables["space_objects"]
    object_links(objects, patterns).createOrReplaceTempView(LINKS_VIEW)
    size_ranges(objects, tables["estimated_size"]).createOrReplaceTempView(
        SIZE_RANGE_VIEW
    )
