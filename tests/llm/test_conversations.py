"""Test conversation repair against reference dynamic programming and exhaustive search. All turns are synthetic."""

import random
import re
from dataclasses import asdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from skyledger.llm.repair_tables import (
    DOOMED,
    END,
    START,
    TRUNCATED,
    RepairCosts,
    RepairTables,
)
from skyledger.runtime import create_child_session
from skyledger.sources.literals import create_local_dataframe
from tests.llm import brute_force

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "tool"]
# These costs make inserts optimal or tied in cases where the default costs never select them.
CHEAP_INSERTS = RepairCosts(rerole=2, delete=2, insert=1, truncated=1)


def trace_edit_scripts(
    tables: RepairTables, conversations: list[tuple]
) -> list[tuple[int, str]]:
    offsets = np.cumsum([0, *map(len, conversations)])
    ones = np.ones(len(conversations), int)
    edits = tables.trace(
        np.concatenate(conversations), offsets, START * ones, END * ones, ones > 0
    )
    return list(
        zip(
            edits.costs,
            (
                script.tobytes().decode()
                for script in np.split(edits.letter, edits.bounds[1:-1])
            ),
        )
    )


def brute_force_edit_script(symbols: tuple, costs: RepairCosts) -> tuple[int, str]:
    inserts = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [inserts]
    for symbol in symbols:
        penalty = costs.truncated * (symbol >= TRUNCATED)
        keep_or_rerole = [
            (penalty, "K", ROLES[symbol % 4][0]),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_or_rerole if symbol != DOOMED else [])],
            inserts,
        ]
    scripts = (zip(*script, strict=True) for script in product(*choices))
    is_valid = re.compile("(s?(ua)+)?").fullmatch
    return min(
        (sum(op_costs), "".join(ops))
        for op_costs, ops, roles in scripts
        if is_valid("".join(roles))
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), CHEAP_INSERTS, RepairCosts(9, 9, 2, 0)]
)
def test_tables_return_lexicographically_first_minimum_cost_edit_script(costs):
    rng = random.Random(0)
    tables = RepairTables(costs)
    short_cases = [
        symbols for length in (1, 2) for symbols in product(range(9), repeat=length)
    ]
    assert trace_edit_scripts(tables, short_cases) == [
        brute_force_edit_script(symbols, costs) for symbols in short_cases
    ]

    long_cases = [
        *product(range(9), repeat=4),
        *(rng.choices(range(9), k=rng.randint(3, 40)) for _ in range(300)),
    ]
    templates = ["{}."] * 4 + ["{}"] * 4 + [""]
    conversations = [
        [
            (turn, ROLES[symbol % 4], templates[symbol].format(turn))
            for turn, symbol in enumerate(symbols)
        ]
        for symbols in long_cases
    ]
    assert trace_edit_scripts(tables, long_cases) == [
        brute_force.repair_conversation(turns, **asdict(costs))[5:7]
        for turns in conversations
    ]


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello! \n"),
        ("assistant", None),
    ]
    rows = [
        ("chat", turn, *message)
        for turn, message in zip(
            [None, 1, 1, 4, 5, 7], [*messages, ("user", "And")], strict=True
        )
    ]
    turns_df = create_local_dataframe(
        spark, rows, "conv_id string, turn int, role string, text string"
    )
    conflicting_cols = dict.fromkeys(
        ["turns", "segment", "seen", "copy", "is_whole", "cost", "a.b"], F.lit("x")
    )
    segments_df = repair_conversations(turns_df.withColumns(conflicting_cols))
    digest = brute_force.sha256("system:Be brief.\nuser:Hi?\nassistant:Hello! \n")
    assert build_repair_report(segments_df).collect() == [
        ("chat", 3, 1, 1, 1, 2, 7, "KKDRDD", digest)
    ]
    actual = (
        explode_repaired_turns(segments_df)
        .orderBy("segment", "place")
        .select("turn", "role")
        .collect()
    )
    assert actual == [(None, "system"), (1, "user"), (4, "assistant")]


@pytest.mark.parametrize("costs", [RepairCosts(), CHEAP_INSERTS])
def test_malformed_rows_and_multi_segment_conversations_match_brute_force(spark, costs):
    rng = random.Random(1)

    def generate_turns(n_rows: int) -> list[tuple]:
        texts = [
            None,
            "",
            " \t\n\v\f\r",
            " ",
            "é…",
            "No!\x1c",
            "Yes! ",
            *(f"{n}." for n in range(n_rows + 20)),
        ]
        roles = [*ROLES, "user", "user", "assistant", "agent", "User", "", None]
        return [
            (
                rng.choice([None, *range(-3, n_rows)]),
                rng.choice(roles),
                rng.choice(texts),
            )
            for _ in range(n_rows)
        ]

    conversations = {
        conv_id: generate_turns(rng.randint(1, 9)) for conv_id in [None, *range(200)]
    }
    conversations |= {
        50: generate_turns(700),
        51: [(None, "user", "Again?")] * 300
        + [(0, "assistant", "x" * 1_500_000 + ".")],
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    settings = {
        "execution.arrow.maxRecordsPerBatch": "37",
        "adaptive.coalescePartitions.enabled": "false",
    }
    session = create_child_session(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )
    segments_df = repair_conversations(
        create_local_dataframe(session, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        costs,
    )

    null_filled = {
        conv_id: [(turn, role or "", text or "") for turn, role, text in turns]
        for conv_id, turns in conversations.items()
    }
    expected = {
        conv_id: brute_force.repair_conversation(turns, **asdict(costs))
        for conv_id, turns in null_filled.items()
    }
    report = build_repair_report(segments_df).collect()
    assert (
        len(report) == len(expected) and {row[0]: row[1:] for row in report} == expected
    )
    segments_pdf = segments_df.select("conv_id", "is_whole").toArrow().to_pandas()
    assert (
        (segments_pdf.conv_id == 50).sum() >= 700 / 37
        and (segments_pdf.conv_id == 51).sum() >= 300 / 37
        and segments_pdf.is_whole.any()
    )


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        build_repair_report(
            repair_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="insert must cost more"):
        RepairTables(RepairCosts(insert=0))
