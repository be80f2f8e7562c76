"""Build project hierarchies and track project versions across snapshots."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from dawnpost import scratch
from dawnpost.operators.tasks import PROJECT_KEY
from dawnpost.skew import (
    GroupWindow,
    first_per_key,
    nulls_last,
    number_rows,
    transform_ordered_groups,
)
from dawnpost.sources.feeds import extract_records, project_columns
from dawnpost.sources.snapshots import RECENCY_COLUMNS

# Number of outline rows per block, and the fan-out between block levels.
_BLOCK_SIZE = 32


def _block_index(pos: Column, width: int) -> Column:
    return floor((pos - 1) / width)


def _subtree_ends(outline: DataFrame) -> DataFrame:
    """Find the `last` position of the subtree rooted at each `pos`.

    A subtree ends just before the next row with an equal or smaller indent. The search runs over
    progressively larger blocks, so no single task processes a whole long outline. A row advances to
    the next level only if its subtree end is unresolved or it could end a subtree from an earlier
    block, which leaves at most two rows per indent in each block.
    """
    max_pos = outline.agg(F.max("pos")).first()[0] or 0
    pos = col("pos")
    rows = outline.select("user_id", "pos", "indent")
    level_results = []
    width = 1
    while True:
        block_window = Window.partitionBy(
            "user_id", _block_index(pos, width * _BLOCK_SIZE)
        )
        indent_window = block_window.orderBy("indent")
        sub_block = _block_index(pos, width) % _BLOCK_SIZE
        first_positions = array(
            *(
                F.min(when(sub_block == i, pos)).over(indent_window)
                for i in range(_BLOCK_SIZE)
            )
        )
        rows = rows.withColumn("firsts", first_positions)
        last_pos = array_min(F.filter("firsts", lambda first_pos: first_pos > pos)) - 1
        width *= _BLOCK_SIZE
        if width >= max_pos:
            level_results.append(
                rows.withColumn(
                    "last", coalesce(last_pos, F.max(pos).over(block_window))
                )
            )
            break
        rows = scratch.checkpoint(
            rows.withColumns(
                {"last": last_pos, "closes": array_min("firsts") == pos}
            ).drop("firsts")
        )
        level_results.append(rows)
        rows = rows.where(col("last").isNull() | col("closes"))
    candidate_ends = reduce(
        DataFrame.union, (df.select("user_id", "pos", "last") for df in level_results)
    )
    return candidate_ends.groupBy("user_id", "pos").agg(F.min("last").alias("last"))


def project_tree_rollup(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return each project's hierarchy position and the open task counts for it and its subtree.

    The list is an outline: a project's parent is the nearest preceding one with a smaller indent.
    A subtree is therefore a contiguous range of rows, so a single range join links projects to
    their ancestors at any depth.
    """
    pos = col("pos")
    open_task_counts = tasks.groupBy(*PROJECT_KEY).agg(
        count_distinct("task_id").alias("n_open")
    )
    projects_with_counts = projects.join(open_task_counts, PROJECT_KEY, "left")
    outline = scratch.stage(
        number_rows(
            projects_with_counts,
            ["user_id"],
            [*nulls_last("project_order"), "project_id"],
        ).select(
            *PROJECT_KEY,
            pos,
            coalesce("project_name", lit("")).alias("name"),
            coalesce("project_indent", lit(1)).alias("indent"),
            zeroifnull("n_open").alias("n_open"),
        )
    )
    subtrees = outline.join(_subtree_ends(outline), ["user_id", "pos"]).select(
        "user_id",
        struct(pos, "project_id", "name").alias("top"),
        "last",
        explode(
            sequence(
                _block_index(pos, _BLOCK_SIZE), _block_index(col("last"), _BLOCK_SIZE)
            )
        ).alias("block"),
    )
    closure_table = scratch.checkpoint(
        outline.withColumn("block", _block_index(pos, _BLOCK_SIZE))
        .join(subtrees, ["user_id", "block"])
        .where(pos.between(col("top.pos"), col("last")))
        .select(*PROJECT_KEY, "n_open", "top")
    )
    subtree_totals = closure_table.groupBy(
        "user_id", col("top.project_id").alias("project_id")
    ).agg(F.sum("n_open").alias("n_open_subtree"))
    path_nodes = col("line")
    hierarchy = (
        closure_table.groupBy(*PROJECT_KEY, "n_open")
        .agg(sort_array(collect_list("top")).alias("line"))
        .select(
            *PROJECT_KEY,
            try_element_at(path_nodes["project_id"], lit(-2)).alias("parent_id"),
            path_nodes[0]["project_id"].alias("root_id"),
            (size(path_nodes) - 1).cast("long").alias("depth"),
            array_join(path_nodes["name"], " / ").alias("path"),
            "n_open",
        )
    )
    return hierarchy.join(subtree_totals, PROJECT_KEY)


def project_history(usable_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of project names and positions from usable project snapshots.

    A record is valid from its own fetch (`step` 1) until the user's next fetch (`step` -1). If it
    is unchanged there, the two steps cancel. The rest alternately open and close versions.
    """
    tracked_cols = ["project_name", "project_order", "project_indent"]
    fetches = usable_snapshots.select("user_id", *RECENCY_COLUMNS, "payload")
    step = col("step")

    def detect_changes(snapshots: DataFrame, window: GroupWindow) -> DataFrame:
        records = extract_records(
            window.after(snapshots, until=(F.min, struct(*RECENCY_COLUMNS))), "projects"
        )
        steps = create_map(lit(1), struct(*RECENCY_COLUMNS), lit(-1), "until")
        return (
            first_per_key(
                records, ["user_id", "snapshot_id", "record_id"], ["list_pos"]
            )
            .select(
                "user_id", *project_columns(), explode(steps).alias("step", "fetch")
            )
            .where(col("fetch").isNotNull())
            .groupBy(*PROJECT_KEY, *tracked_cols, "fetch")
            .agg(F.sum(step).alias("step"))
            .where(step != 0)
        )

    def get_fetch_time(step_value: int) -> Column:
        return F.max(when(step == step_value, col("fetch.fetched_at")))

    changes = transform_ordered_groups(
        fetches, ["user_id"], RECENCY_COLUMNS, detect_changes, row_weight=20
    )
    return (
        number_rows(changes, PROJECT_KEY, ["fetch", step])
        .groupBy(*PROJECT_KEY, ceil(col("pos") / 2).alias("version"), *tracked_cols)
        .agg(
            get_fetch_time(1).alias("valid_from"), get_fetch_time(-1).alias("valid_to")
        )
    )
