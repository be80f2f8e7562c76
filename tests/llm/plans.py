"""Helpers for inspecting the shuffles in an operator's query plans."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from dawnpost import scratch
from tests.support import get_query_plan

_EXCHANGE_PATTERN = re.compile(r"\) Exchange\nInput (.*)\nArguments: (.*)")
_COLUMN_PATTERN = re.compile(r"(\w+)#\d+")


@contextmanager
def staged_plans():
    """Yield a list that collects the query plan of each DataFrame staged within the block."""
    original_stage, plans = scratch.stage, []

    def stage_spy(df, *args):
        plans.append(get_query_plan(df))
        return original_stage(df, *args)

    with patch.object(scratch, "stage", stage_spy):
        yield plans


def parse_shuffles(*plans: str) -> list[tuple[list[str], list[str]]]:
    """Return the partitioning columns and the input columns of each shuffle."""
    exchanges = _EXCHANGE_PATTERN.findall("".join(plans))
    return [
        (_COLUMN_PATTERN.findall(partitioning), _COLUMN_PATTERN.findall(inputs))
        for inputs, partitioning in exchanges
    ]
