"""End-to-end tabular workflow, from landing files to statistics."""

from __future__ import annotations

from functools import partial

from smeltwork.plans.stages import Stage, resume
from smeltwork.plans.tabular import layers, statistics
from smeltwork.plans.tabular.records import LAYOUT, DEFAULT_HEIGHT_BOUNDS, HeightBounds
from smeltwork.sources.csv_files import CsvFiles, CsvLayout
from smeltwork.sources.landing import Landing
from smeltwork.sources.store import Store


def refine_datasets(
    store: Store,
    landing: Landing,
    layout: CsvLayout = LAYOUT,
    heights: HeightBounds = DEFAULT_HEIGHT_BOUNDS,
    per_dataset: bool = False,
    allow_empty_start: bool = False,
) -> list[str]:
    """Build the layers, the statistics and `gold_main`, and return the names of the tables built.

    If `per_dataset` is set, or was set in an earlier run, each dataset also gets its own numbered tables. If no file is
    accepted, the run fails before modifying any table; `allow_empty_start` lets a new store start empty instead.
    Rerunning with the same `store.run_id` resumes after the last stage completed with the same options.
    """

    def build_bronze(target: Store) -> None:
        layers.load_bronze(
            target, CsvFiles.from_landing(landing, layout), allow_empty_start
        )

    def build_gold_main(target: Store) -> None:
        layers.write_gold_main(target, target.read(layers.GOLD))

    stages = [
        Stage(layers.BRONZE, build_bronze, (landing.path, layout)),
        Stage(layers.SILVER, partial(layers.build_silver, heights=heights), heights),
        Stage(layers.GOLD, layers.build_gold),
        Stage(statistics.STATS, statistics.build_stats, home=layers.summary_store),
        Stage(layers.GOLD_MAIN, build_gold_main, home=layers.summary_store),
    ]
    built_tables = resume(store, stages)
    layers.publish_layers(store, per_dataset)
    return built_tables
