"""Tests for the CLI options that set tariffs, points rules and as-of timestamps."""

from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_tables
from tillroll.cli import main

CHEAP_TARIFF = "meatlovers=1.50,Seasonal=2,extra=0,km=1"


@pytest.fixture
def run(spark, worked_example, tmp_path):
    """Return a helper that runs a command on the worked example and collects one output table."""

    def run_command(command, table, *options):
        assert (
            main(
                [
                    command,
                    "--input",
                    worked_example,
                    "--output",
                    str(tmp_path),
                    *options,
                ]
            )
            == 0
        )
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / table)))

    return run_command


def test_delivered_profit_uses_custom_tariff(run):
    assert run("delivered-profit", "delivered_profit", "--tariff", CHEAP_TARIFF) == [
        (Decimal("4.50"), Decimal("36.90"), Decimal("-32.40"))
    ]


def test_named_tariffs_overwrite_previous_run(run):
    assert len(run("compare-tariffs", "tariffs_used")) == 3
    tariff_options = [
        "--tariffs",
        f"cheap:{CHEAP_TARIFF}",
        "--tariffs",
        "free:extra=0,km=0",
    ]
    assert run("compare-tariffs", "tariff_comparison", *tariff_options) == [
        ("cheap", 4, Decimal("4.50"), Decimal("36.90"), Decimal("-32.40"), 4),
        ("free", 4, 0, 0, 0, 0),
    ]


def test_custom_rule_set_with_customer_filter(run):
    options = ["--customers", "B", "C", "--scheme", "per_dollar=1,bonus_products=none"]
    assert run("promotion-points", "promotion_points", *options) == [("B", 27)]


def test_named_rule_sets_with_cutoff_date(run):
    rule_options = [
        "--rule-sets",
        "flat:per_dollar=1,multiplier=1",
        "noodles:bonus_products=2+3",
    ]
    filter_options = ["--customers", "B", "--cutoff", "2021-01-16"]
    assert run(
        "compare-points-rules", "points_by_rule_set", *rule_options, *filter_options
    ) == [
        ("B", "flat", 19, 0, 0),
        ("B", "noodles", 300, 110, 281),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["compare-tariffs", "--tariffs", CHEAP_TARIFF],
        ["compare-tariffs", "--tariffs", "a:extra=1"],
        ["compare-tariffs", "--tariffs", "a:extra=-1,km=1"],
        ["compare-tariffs", "--tariffs", "a:extra=1,km=0.125"],
        ["compare-tariffs", "--tariffs", "a:extra=1,km=1,KM=2"],
        ["compare-tariffs", "--tariffs", f"a:{CHEAP_TARIFF}", f"a:{CHEAP_TARIFF}"],
        ["compare-points-rules", "--rule-sets", "a:bonus=1"],
        ["compare-points-rules", "--rule-sets", "a:multiplier=1.5"],
        ["compare-points-rules", "--rule-sets", "a:welcome_days=-1"],
        ["compare-points-rules", "--rule-sets", "a:multiplier=1", "a:multiplier=2"],
    ],
    ids=" ".join,
)
def test_rejects_invalid_scenarios_before_any_write(
    spark, worked_example, tmp_path, arguments
):
    with pytest.raises(SystemExit) as exc_info:
        raise SystemExit(
            main([*arguments, "--input", worked_example, "--output", str(tmp_path)])
        )
    assert exc_info.value.code and not list(tmp_path.iterdir())


def test_dispatch_history_as_of_timestamp(spark, tmp_path, capsys):
    correction = (1, 7, "2021-03-14 02:30:00", False, 1, None, None, None, "corrected")
    tables = {"runner_orders": [(7, 1, None, None, None, "first")]}
    source = write_tables(
        tmp_path / "in", tables | {"runner_order_updates": [correction]}
    )
    for as_of, expected in [
        ("2021-03-14 02:29:59", "first"),
        ("2021-03-14 02:30", "corrected"),
    ]:
        options = [
            "--input",
            source,
            "--output",
            str(tmp_path / "out"),
            "--as-of",
            as_of,
        ]
        assert main(["dispatch-history", *options]) == 0
        assert expected in capsys.readouterr().out
