"""Resumable execution of workflow stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from smeltwork.sources.store import Store, Table

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A workflow step that writes `table` last. `home` resolves the table's store, which defaults to the input store.

    `options` holds everything the result depends on other than the upstream stages.
    """

    table: Table
    run: Callable[[Store], object]
    options: object = None
    home: Callable[[Store], Store] = lambda store: store


def resume(store: Store, stages: Sequence[Stage]) -> list[str]:
    """Resume from the first stage this run has not completed with these options and return the built table names."""
    built_tables = []
    for stage in stages:
        store = replace(store, options=f"{store.options}{stage.options!r};")
        if built_tables or not stage.home(store).written_in_this_run(stage.table):
            log.info("Building %s.%s", stage.home(store).namespace, stage.table.name)
            stage.run(store)
            built_tables.append(stage.table.name)
    return built_tables
