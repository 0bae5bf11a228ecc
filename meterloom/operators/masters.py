"""Type casting and validation of master workbook rows.

A master workbook holds one site's buildings, locations, measure types and tags as four named
tables. Workbooks are processed together, identified by `path`, and validated independently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.execution import materialize
from meterloom.functions.decimals import is_decimal, to_bound, to_id
from meterloom.functions.values import first_match, switch
from meterloom.operators import ranking
from meterloom.operators.joins import lookup_join, hint_shuffle_join


@dataclass(frozen=True)
class MasterTable:
    """Schema of a named table: its target dimension, fields and secondary unique key."""

    dimension: str
    id: str
    name: str
    references: tuple[str, ...] = ()
    details: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.id, *self.references, *self.details)


MASTER_TABLES = {
    "tbl_buildings": MasterTable(
        "buildings", "building_id", "building_name", unique=("name",)
    ),
    "tbl_locations": MasterTable(
        "locations",
        "location_id",
        "location_name",
        references=("building_id",),
        details=("floor",),
        unique=("building_id", "name", "floor"),
    ),
    "tbl_measure_types": MasterTable(
        "measure_types", "measure_type_id", "measure_type_name", details=("unit",)
    ),
    "tbl_tags": MasterTable(
        "tags",
        "tag_id",
        "tag_code",
        references=("building_id", "location_id", "measure_type_id"),
        details=("min_value", "max_value", "is_active"),
        unique=("name",),
    ),
}

ROW_KEY = ("path", "table_name", "row_no")
PARENT_IDS = ("building_id", "location_id", "measure_type_id")
IDS = (*PARENT_IDS, "tag_id")
BOUNDS = ("min_value", "max_value")
FIELDS = (*IDS, "floor", "unit", *BOUNDS, "is_active")

# Maximum field lengths, in characters.
MAX_LENGTHS = {"unit": 5, "tag_code": 10}

CHECKS = ("column", "key", "reference")
VIOLATION_COUNTS = tuple(f"{check}_violations" for check in CHECKS)


def _is_table(name: str) -> Column:
    return F.col("table_name") == name


def _has_field(field: str) -> Column:
    return F.col("table_name").isin(
        [n for n, t in MASTER_TABLES.items() if field in t.fields]
    )


def _get_text_by_header(predicate: Callable[[Column], Column]) -> Column:
    """Return the text of the cell whose header matches, or null unless exactly one matches."""
    matching_cells = F.filter("cells", lambda cell: predicate(cell["header"]))
    return F.when(F.size(matching_cells) == 1, F.get(matching_cells, 0)["text"])


def _get_field_text(field: str) -> Column:
    def matches_field(header: Column) -> Column:
        # Side-by-side tables repeat id headers, so authors disambiguate them: "building_id (2)".
        is_variant = header.contains(field) & ~_is_table("tbl_buildings")
        return (header == field) | is_variant if field in IDS else header == field

    return F.when(_has_field(field), _get_text_by_header(matches_field))


def extract_raw_fields(master_rows: DataFrame) -> DataFrame:
    """Extract `FIELDS` as raw strings from rows that have a `name` (for tags, the tag code)."""
    name_header = switch(
        "table_name", {name: t.name for name, t in MASTER_TABLES.items()}
    )
    return master_rows.select(
        *ROW_KEY,
        _get_text_by_header(lambda header: header == name_header).alias("name"),
        *(_get_field_text(field).alias(field) for field in FIELDS),
    ).filter(F.col("name").isNotNull())


def cast_fields(raw_rows: DataFrame) -> DataFrame:
    """Cast the ids, bounds and active flag from `extract_raw_fields` to their storage types.

    Values that cannot be cast become null. A tag is active unless `is_active` is "false".
    """
    return raw_rows.withColumns(
        {field: to_id(F.col(field)) for field in IDS}
        | {field: to_bound(F.col(field)) for field in BOUNDS}
        | {
            "is_active": F.when(
                _has_field("is_active"), ~F.col("is_active").eqNullSafe("false")
            )
        }
    )


def _first_violated_rule() -> Column:
    """Return the first rule `text` violates for `column_name`, or null. Bounds may be blank or NaN."""
    text, field = F.col("text"), F.col("column_name")
    is_id = field.isin(*IDS)
    is_bound = field.isin(*BOUNDS)
    violated_rule = first_match(
        {
            "not_null": text.isNull(),
            "too_long": F.char_length(text) > switch("column_name", MAX_LENGTHS),
            "not_numeric": (is_id | is_bound) & ~is_decimal(text),
            "overflow": (is_id & to_id(text).isNull())
            | (is_bound & to_bound(text).isNull()),
        }
    )
    return F.when(~is_bound | (F.lower(F.trim(text)) != "nan"), violated_rule)


def find_column_violations(raw_rows: DataFrame) -> DataFrame:
    """Find values from `extract_raw_fields` that are missing, non-numeric, too large or too long.

    The fields are unpivoted first so Spark compiles the rules once rather than once per field.
    """
    checked_fields = (*IDS, "floor", "unit", *BOUNDS)
    field_filters = {field: _has_field(field) for field in checked_fields} | {
        "tag_code": _is_table("tbl_tags")
    }
    return (
        raw_rows.withColumnRenamed("name", "tag_code")
        .unpivot(list(ROW_KEY), list(field_filters), "column_name", "text")
        .filter(switch("column_name", field_filters))
        .select(
            *ROW_KEY,
            "column_name",
            F.explode(F.array(_first_violated_rule())).alias("rule"),
        )
        .filter(F.col("rule").isNotNull())
    )


def _key_as_string_array(fields: tuple[str, ...]) -> Column:
    """Encode a key as a string array so all tables share a key type. Null if any field is null."""
    all_non_null = reduce(and_, (F.col(field).isNotNull() for field in fields))
    return F.when(
        all_non_null, F.array(*(F.col(field).cast("string") for field in fields))
    )


def find_key_violations(typed_rows: DataFrame) -> DataFrame:
    """Find all rows with a duplicate "primary" or "unique" key within their table."""
    primary_keys = {
        name: _key_as_string_array((table.id,)) for name, table in MASTER_TABLES.items()
    }
    unique_keys = {
        name: _key_as_string_array(t.unique)
        for name, t in MASTER_TABLES.items()
        if t.unique
    }
    key_values = (
        typed_rows.withColumns(
            {
                "primary": switch("table_name", primary_keys),
                "unique": switch("table_name", unique_keys),
            }
        )
        .unpivot(list(ROW_KEY), ["primary", "unique"], "key_name", "key_value")
        .filter(F.col("key_value").isNotNull())
    )
    join_keys = ["path", "table_name", "key_name", "key_value"]
    duplicates = (
        key_values.groupBy(*join_keys)
        .agg(F.count("*").alias("occurrences"), F.min("row_no").alias("first_row_no"))
        .filter(F.col("occurrences") > 1)
    )
    return lookup_join(key_values, duplicates, join_keys, spread_by="row_no").select(
        *ROW_KEY, "key_name", "occurrences", "first_row_no"
    )


def find_reference_violations(typed_rows: DataFrame) -> DataFrame:
    """Find location and tag foreign keys that have no parent row in the same workbook."""
    ids = typed_rows.unpivot(
        list(ROW_KEY), list(PARENT_IDS), "column_name", "id"
    ).dropna(subset="id")
    primary_key_name = switch(
        "table_name", {name: table.id for name, table in MASTER_TABLES.items()}
    )
    is_parent = F.col("column_name") == primary_key_name
    join_keys = ["path", "column_name", "id"]
    missing_ids = (
        ids.groupBy(*join_keys)
        .agg(F.max(is_parent).alias("found"))
        .filter(~F.col("found"))
    )
    return lookup_join(
        ids, missing_ids, join_keys, spread_by="row_no", how="left_semi"
    ).select(*ROW_KEY, "column_name", F.col("id").alias("missing_id"))


def violations(raw_rows: DataFrame, typed_rows: DataFrame) -> DataFrame:
    """Union the results of all `CHECKS` into a common schema: `check_name`, `subject`, `detail`."""
    check_results = (
        (find_column_violations(raw_rows), "column_name", F.col("rule")),
        (
            find_key_violations(typed_rows),
            "key_name",
            F.format_string("first in row %d", "first_row_no"),
        ),
        (
            find_reference_violations(typed_rows),
            "column_name",
            F.format_string("no id %d", "missing_id"),
        ),
    )
    normalized_results = (
        rows.select(
            *ROW_KEY,
            F.lit(check).alias("check_name"),
            F.col(subject).alias("subject"),
            detail.alias("detail"),
        )
        for check, (rows, subject, detail) in zip(CHECKS, check_results)
    )
    return reduce(DataFrame.unionByName, normalized_results)


def verdicts(
    workbooks: DataFrame, typed_rows: DataFrame, violation_rows: DataFrame
) -> DataFrame:
    """Assign each workbook a `verdict`: "unreadable", "missing_table", "refused" or "accepted".

    `violation_rows` is the output of `violations`. Counts are null if the tables could not be read.
    """
    tag_rows = typed_rows.filter(_is_table("tbl_tags")).select(
        "path", F.lit("tag_rows").alias("item")
    )
    items = violation_rows.select(
        "path", F.concat("check_name", F.lit("_violations")).alias("item")
    )
    count_cols = [*VIOLATION_COUNTS, "tag_rows"]
    counts = (
        items.unionByName(tag_rows)
        .groupBy("path")
        .agg(*(F.count_if(F.col("item") == name).alias(name) for name in count_cols))
    )
    validation_status = F.when(F.greatest(*VIOLATION_COUNTS) > 0, "refused").otherwise(
        "accepted"
    )
    return workbooks.join(counts, "path", "left").select(
        "path",
        "modified",
        "site",
        F.coalesce("problem", validation_status).alias("verdict"),
        "error",
        *(
            F.when(F.col("problem").isNull(), F.zeroifnull(name)).alias(name)
            for name in count_cols
        ),
    )


def find_superseding_workbooks(
    new_verdicts: DataFrame, previous_verdicts: DataFrame
) -> DataFrame:
    """Return the site and path of each site's latest accepted workbook, unless already processed."""
    candidates = new_verdicts.withColumn("seen", F.lit(False)).unionByName(
        previous_verdicts.withColumn("seen", F.lit(True))
    )
    return (
        candidates.filter(F.col("verdict") == "accepted")
        .groupBy("site")
        .agg(F.max(F.struct("modified", "path", "seen")).alias("newest"))
        .filter(~F.col("newest.seen"))
        .select("site", "newest.path")
    )


def build_tag_versions(typed_rows: DataFrame, verdict_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tag code's settings from its site's accepted workbooks.

    `verdict_rows` is the output of `verdicts`. A version is valid from the workbook that introduces
    it until the next one that changes or omits the tag; `valid_until` is null for current versions.
    """
    accepted = verdict_rows.filter(F.col("verdict") == "accepted").select(
        "site", "modified", "path"
    )
    revisions = materialize(
        ranking.with_position(accepted, ["site"], ["modified", "path"])
    )
    next_revisions = revisions.select(
        "site",
        (F.col("position") - 1).alias("last"),
        F.col("modified").alias("valid_until"),
    )
    version_cols = ("site", "tag_code", "tag_id", *PARENT_IDS, *BOUNDS, "is_active")
    # Gaps and islands: position minus row number is constant across consecutive revisions.
    row_number = F.row_number().over(
        Window.partitionBy(*version_cols).orderBy("position")
    )
    tags = typed_rows.filter(_is_table("tbl_tags")).withColumnRenamed(
        "name", "tag_code"
    )
    versions = (
        lookup_join(tags, revisions, "path", spread_by="row_no")
        .withColumn("spell", F.col("position") - row_number)
        .groupBy(*version_cols, "spell")
        .agg(
            F.min_by("path", "position").alias("source_path"),
            F.min("modified").alias("valid_from"),
            F.max("position").alias("last"),
        )
    )
    return lookup_join(
        versions, next_revisions, ["site", "last"], spread_by="tag_code", how="left"
    ).select(*version_cols, "source_path", "valid_from", "valid_until")


def diff_tags(typed_rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tags that loading each draft workbook would add, change or remove.

    A draft covers only its own locations, so stored tags elsewhere are not reported as removed.
    """
    old_cols = ("old_min", "old_max", "old_active")
    new_cols = ("new_min", "new_max", "new_active")
    settings = (
        F.col("min_value"),
        F.col("max_value"),
        F.col("is_active").eqNullSafe(True),
    )
    stored_tags = tags.select(
        "tag_code", "location_id", *(c.alias(n) for c, n in zip(settings, old_cols))
    )
    draft_tags = (
        typed_rows.filter(_is_table("tbl_tags"))
        .groupBy("path", F.col("name").alias("tag_code"))
        .agg(
            *(
                F.min_by(column, "row_no").alias(name)
                for column, name in zip(settings, new_cols)
            )
        )
    )
    change_type = first_match(
        {
            "added": F.col("old_active").isNull(),
            "changed": F.struct(*old_cols) != F.struct(*new_cols),
        }
    )
    joined_tags = lookup_join(
        draft_tags, stored_tags, "tag_code", spread_by="path", how="left"
    )
    draft_locations = (
        typed_rows.filter(_is_table("tbl_locations"))
        .select("path", "location_id")
        .distinct()
    )
    removed_tags = (
        draft_locations.join(hint_shuffle_join(stored_tags), "location_id")
        .join(hint_shuffle_join(draft_tags), ["path", "tag_code"], "left_anti")
        .withColumn("change", F.lit("removed"))
    )
    return (
        joined_tags.withColumn("change", change_type)
        .filter(F.col("change").isNotNull())
        .unionByName(removed_tags, allowMissingColumns=True)
        .select("path", "tag_code", "change", *old_cols, *new_cols)
    )
